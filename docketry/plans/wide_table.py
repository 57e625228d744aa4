"""The defendant table: the spine plus every child attribute, validated, 59 columns.

Duplicate policy.  The release repeats some rows of tables that should hold
one row per key (a case re-exported with a changed status, repeated lookup
rows).  The wide table keeps, for every key of a one-row-per-key table, its last row in file order
(the latest export of the record), so that one stale duplicate does not stop
the monthly build.  Every join is still audited and must neither lose the
spine nor add rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.clean import clean_strings, normalize_missing, squish
from docketry.operators import quality as Q
from docketry.operators.joins import JoinAudit, JoinGuardError, check_audit, first_keys
from docketry.operators.redact import REDACTION_POLICY, redact_columns
from docketry.plans.attributes import (
    case_columns, charge_summary_by_key, court_columns, judge_summary_by_key,
    latest_rows, sentence_columns, status_snapshot_by_key, with_lead_statute,
)
from docketry.plans.cohort import CASE_KEYS, select_cohort_df
from docketry.plans.spine import SPINE_COLUMNS, spine_df, spine_report
from docketry.session import cut_lineage
from docketry.sources.tables import read_table

log = logging.getLogger(__name__)

CASE_COLS = ("case_status", "lead_charge", "unit", "case_type", "branch", "offense_from", "offense_to",
             "close_date")
SENTENCE_COLS = ("sent_date", "fine", "incar_type", "incar_days", "incar_months", "incar_years")
CHARGE_COLS = ("n_crthis", "n_inst", "category", "pent_prov")
COURT_COLS = ("court", "court_number", "court_loc", "disposition", "disp_reason1", "disp_reason2",
              "disp_reason3", "disp_date")
STATUS_COLS = ("n_status", "status_type_first", "start_date_first", "end_date_first", "custody_loc_first",
               "deten_reason_first", "term_reason_first", "status_type_last", "start_date_last",
               "end_date_last", "custody_loc_last", "deten_reason_last", "term_reason_last")
JUDGE_COLS = ("n_judges", "judge_list", "judge_name_first", "judge_type_first")
# Columns built before publication: the spine's columns (its id parts included) and every attribute.
BUILT_COLUMNS = (SPINE_COLUMNS + CASE_COLS + SENTENCE_COLS + ("prog_cat", "charges_list") + CHARGE_COLS
                + COURT_COLS + STATUS_COLS + JUDGE_COLS)
# The published table: 59 columns, one row per kept participant row.  The id parts live on in the
# display ids; the written build keeps them for the checks and for ordering the shards.
WIDE_COLUMNS = tuple(c for c in BUILT_COLUMNS if c not in ("caseid", "id"))
# The text columns that are not yet free of missing-value tokens and outer white space when the table is built.
UNCLEANED_COLUMNS = ("participant_id", "case_id", "charges_list", "category", "pent_prov", "judge_list", "judge_name_first", "judge_type_first")
DATE_COLUMNS = ("sys_init_date", "offense_from", "offense_to", "close_date", "sent_date", "disp_date")


def _right_keys(df: DataFrame, keys) -> list:
    """Join keys of a right side as ``_r0``, ``_r1``, ...; the first (the district) is squished."""
    return [(squish(df[k]) if i == 0 else df[k]).alias(f"_r{i}") for i, k in enumerate(keys)]


def _join_keys(wide: DataFrame, right: DataFrame, n_keys: int) -> DataFrame:
    """Left join on the wide side's (``_jd``, caseid[, id]) and drop the right key columns.

    Every join names the same key columns of the wide side, so consecutive
    sort-merge joins on the same keys reuse its hash partitioning and only the
    right side is shuffled.  The district comes last, as numbers are sorted faster.
    """
    left_keys = ("_jd", "caseid", "id")[:n_keys]
    cond = [wide[k] == right[f"_r{i}"] for i, k in enumerate(left_keys)]
    return wide.join(right, [*cond[1:], cond[0]], "left").drop(*[f"_r{i}" for i in range(n_keys)])


def assemble(spark: SparkSession, base_dir: str, masked: bool = False, cases: str = "cases", only: DataFrame | None = None,
             cohort: DataFrame | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """Build and write the defendant table; returns (spine, table with match flags, names of the one-row joins).

    Joins run case-level sides first (keyed by district and case), then the
    participant-level sides (district, case and participant), so the wide side
    is shuffled once per key set rather than once per join.
    ``masked`` applies the redaction policy to the tables as they are read,
    for a table that leaves the secure area.  ``cases`` names the case table of
    the wanted release.  ``only`` restricts the table to some cases, given by their
    squished ``_district`` and ``_case``.  ``cohort`` is the written cohort, if there is one already.
    """
    def table(name: str, with_order: bool = True) -> DataFrame:
        df = read_table(spark, base_dir, name, with_order=with_order)
        if only is not None and name in ("participants", "charges"):
            df = df.join(only, (squish(df["district"]) == only["_district"]) & (df["caseid"] == only["_case"]), "left_semi")
        return redact_columns(df, REDACTION_POLICY.get(name, ())) if masked else df

    charges = table("charges")
    # The cohort is written once: its case keys restrict the spine and its charge lists join the table,
    # so the charges are scanned and their citations normalised once for both.
    if cohort is None:
        cohort = cut_lineage(select_cohort_df(charges), "cohort")
    spine = cut_lineage(spine_df(table("participants", with_order=False), cohort.select(*CASE_KEYS)), "spine")
    def latest(name: str, child: DataFrame, keys: list[str], columns: dict[str, Column]) -> tuple[str, DataFrame]:
        return name, latest_rows(child, keys, columns, spine, f"_hit_{name}", whole=f"_{name}")

    case_level = [
        latest("case", with_lead_statute(table(cases)), ["district", "id"], case_columns()),
        ("cohort", cohort.select(*_right_keys(cohort, ["district", "caseid"]), "charges_list", F.lit(1).alias("_hit_cohort"))),
    ]
    participant_level = [
        latest("sentence", table("sentences"), ["district", "caseid", "partid"], sentence_columns()),
        latest("prog_cat", table("prog_cats"), ["district", "caseid", "id"], {"prog_cat": normalize_missing("prog_cat")}),
        latest("court_hist", table("court_hist"), ["district", "caseid", "id"], court_columns()),
    ]
    # One-row-per-key sides are reduced to one row per key above, so a join can only lose the
    # spine, never multiply it.  Each side carries its key's number of rows; after the table is written
    # once, a single aggregation over it audits every join, and no side is computed twice.
    # The columns of each side stay together in one struct until the last join, so no join copies them one by one.
    spine_columns = [c for c in SPINE_COLUMNS if c not in ("caseid", "id")]
    wide = spine.select(squish("district").alias("_jd"), "caseid", "id", F.struct(*spine_columns).alias("_spine"))
    for _, right in case_level:
        wide = _join_keys(wide, right, 2)
    for _, right in participant_level:
        wide = _join_keys(wide, right, 3)
    summaries = [
        ("charges", charge_summary_by_key(spine, charges), "id", CHARGE_COLS),
        ("judges", judge_summary_by_key(spine, table("court_judge"), table("judges"), table("judge_types")), "id", JUDGE_COLS),
        ("status", status_snapshot_by_key(spine, table("defend_stat")), "partid", STATUS_COLS),
    ]
    for name, summary, id_col, cols in summaries:
        right = summary.select(F.col("_d").alias("_r0"), F.col("caseid").alias("_r1"),
                               F.col(id_col).alias("_r2"), *cols, F.lit(1).alias(f"_hit_{name}"))
        wide = _join_keys(wide, right, 3)
    one_row = [name for name, _ in case_level + participant_level]
    flags = [f"_hit_{name}" for name in [*one_row, *[s[0] for s in summaries]]]
    wide = wide.select("*", *[f"{side}.*" for side in ("_spine", "_case", "_sentence", "_prog_cat", "_court_hist")])
    wide = wide.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in ("n_crthis", "n_inst", "n_status",
                                                                           "n_judges") else F.col(c)
          for c in BUILT_COLUMNS], *flags)
    return spine, cut_lineage(wide, "defendant_table"), one_row


def build_wide_table_df(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, stop_on_rule_failure: bool = False,
                        masked: bool = False, cohort: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The 59-column table (materialised) and its evaluated validation report.

    Failed rules are logged; with ``stop_on_rule_failure`` the build stops
    listing every failed rule instead.  The report is computed on the written
    build, which still holds the id parts.  For the other arguments see ``assemble``.
    """
    spine, written, one_row = assemble(spark, base_dir, masked, cohort=cohort)
    check_date_columns(written)
    audit_written(spine, written, one_row)
    # The rules run once over the written table; the report is kept as a small table of its own.
    report = cut_lineage(wide_table_report(written, as_of), "defendant_table_rules")
    if stop_on_rule_failure:
        Q.enforce(report, "defendant table")
    for r in report.filter(F.col("fails") > 0).collect():
        log.warning("defendant table: rule %s fails on %d of %d items", r["rule"], r["fails"], r["items"])
    return written.select(*WIDE_COLUMNS), report


def check_date_columns(table: DataFrame) -> None:
    """Stop when a column that holds dates has another type."""
    wrong = [f"{c} is {kind}" for c, kind in table.dtypes if c in DATE_COLUMNS and kind != "date"]
    if wrong:
        raise TypeError(f"defendant table: {', '.join(wrong)}, not date")


def audit_written(spine: DataFrame, written: DataFrame, names: list[str]) -> None:
    """Fail when a join matched no spine row or when the table's row count differs from the spine's."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(f"_hit_{n}").alias(n) for n in names]
    aggs += [F.count_if(F.col(f"_hit_{n}") > 1).alias(f"_older_{n}") for n in names]
    row = written.agg(*aggs).collect()[0]
    left = spine.count()
    for n in names:
        audit = JoinAudit(left, row[n], 0, 0, row["_rows"], [])
        check_audit(n, audit, warn_duplicates=False)
        log.info("%s: %d of %d rows matched, %d of them a key with older rows", n, row[n], left, row[f"_older_{n}"])


def wide_table_rules() -> list[Q.Rule]:
    return [Q.not_all_null(c) for c in WIDE_COLUMNS if c not in ("participant_id", "case_id", "district")]


def wide_table_report(wide: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The spine's rules, a not-all-NULL rule per attribute, uniqueness and the per-case count."""
    return (spine_report(wide.select(*SPINE_COLUMNS), as_of)
            .unionByName(Q.validate(wide, wide_table_rules()))
            .unionByName(Q.unique_rule(wide, ["case_id", "participant_id"], "unique_case_participant"))
            .unionByName(Q.group_count_rule(wide, ["district", "caseid"], "id", "n_participants",
                                            "n_participants_matches")))


def build_wide_table(spark: SparkSession, base_dir: str) -> DataFrame:
    wide, _ = build_wide_table_df(spark, base_dir)
    return wide


NONE_MISSING = ("participant_id", "case_id", "district", "sys_init_date", "participant_type", "case_status", "lead_charge", "branch")
MAY_BE_MISSING = ("agency", "role", "n_participants", "offense_to", "charges_list", "pent_prov", "disp_reason2", "disp_reason3")


def _missing(column: str) -> Column:
    """How many rows lack a value."""
    return F.count("*") - F.count(F.col(column))


def audit_columns(table: DataFrame, uncleaned: Iterable[str] | None = None) -> DataFrame:
    """Type, missing share and missing-value rule of each column, from one pass over the table.

    An empty table has no missing shares, and its rules hold.  ``uncleaned`` names the text
    columns that still have to be cleaned, by default all.
    """
    table = clean_strings(table, uncleaned)
    counts = table.agg(F.count("*").alias("_n"), *[_missing(c).alias(c) for c in table.columns])
    rows = []
    for name, kind in table.dtypes:
        rule = "none missing" if name in NONE_MISSING else None if name in MAY_BE_MISSING else "not all missing"
        holds = {"none missing": F.col(name) == 0, "not all missing": (F.col(name) < F.col("_n")) | (F.col("_n") == 0)}
        rows.append(F.struct(
            F.lit(name).alias("col_name"), F.lit(kind).alias("col_type"),
            F.lit(kind == "date" if name in DATE_COLUMNS else None).cast("boolean").alias("type_ok"),
            F.when(F.col("_n") > 0, F.col(name) * 100.0 / F.col("_n")).alias("percent_missing"), F.lit(rule).cast("string").alias("rule"),
            holds.get(rule, F.lit(None)).cast("boolean").alias("rule_ok")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def audit_defendant_table(spark: SparkSession, base_dir: str, stop: bool = False) -> DataFrame:
    """Audit the defendant table before it is published; with ``stop``, failed columns stop the job."""
    report = audit_columns(build_wide_table(spark, base_dir), UNCLEANED_COLUMNS)
    if stop:
        failed = [r.col_name for r in report.where("NOT type_ok OR NOT rule_ok").collect()]
        if failed:
            raise ValueError(f"defendant table: columns that fail the audit: {', '.join(failed)}")
    return report


# The tables joined to the spine: the join's name in ``assemble`` and the columns it adds.
JOINED_TABLES = {"cases": ("case", CASE_COLS), "sentences": ("sentence", SENTENCE_COLS), "prog_cats": ("prog_cat", ("prog_cat",)),
                 "charges": ("charges", CHARGE_COLS), "court_hist": ("court_hist", COURT_COLS), "defend_stat": ("status", STATUS_COLS),
                 "court_judge": ("judges", JUDGE_COLS)}


def missing_by_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which offices leave which joined columns empty, and how often because the whole record is missing.

    One row per district, joined table and added column, and the same over all districts as
    'ALL'.  One pass over the table counts everything.  Stops when a join matches nothing,
    naming the first keys without a match.
    """
    _, built, _ = assemble(spark, base_dir)
    table = clean_strings(built, UNCLEANED_COLUMNS)
    counts = table.groupBy("district").agg(
        F.count("*").alias("n_rows"), *[_missing(f"_hit_{name}").alias(f"_un_{name}") for name, _ in JOINED_TABLES.values()],
        *[_missing(c).alias(c) for _, cols in JOINED_TABLES.values() for c in cols])
    numbers = [c for c in counts.columns if c != "district"]
    levels = cut_lineage(counts.select(F.explode(F.array("district", F.lit("ALL"))).alias("district"), *numbers).groupBy("district")
                         .agg(*[F.sum(c).alias(c) for c in numbers]), "missing-counts")
    for total in levels.where("district = 'ALL'").collect():
        for source, (name, _) in JOINED_TABLES.items():
            if total[f"_un_{name}"] == total["n_rows"]:
                raise JoinGuardError(f"{source}: no defendant matched; unmatched keys include {first_keys(built, ['district', 'caseid', 'id'])}")
    entries = F.explode(F.array(*[F.struct(F.lit(source).alias("source"), F.lit(c).alias("col_name"), F.col(f"_un_{name}").alias("n_unmatched"),
                                           F.col(c).alias("n_missing")) for source, (name, cols) in JOINED_TABLES.items() for c in cols]))
    return (levels.select("district", "n_rows", entries.alias("e"))
            .select("district", "e.source", "e.col_name", "n_rows", "e.n_unmatched", "e.n_missing", (F.col("e.n_missing") * 100.0 / F.col("n_rows")).alias("percent_missing")))
