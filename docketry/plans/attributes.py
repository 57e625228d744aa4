"""Per-defendant attributes from the child tables, attached to the spine.

One-row-per-defendant children (case, sentence, program) give the last row in
file order where a corrected record was exported again; court records are
attached with a guarded join that fails rather than multiply spine rows.  Many-row children (charges, custody statuses, judge assignments) are
first cut down to the spine's defendants with a semi join, collapsed to one
row per defendant with partial aggregations, and then left-joined.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.clean import clean_lookup_value, normalize_missing, squish
from docketry.functions.keys import full_name
from docketry.operators.aggregate import last_row_per_key, ordered_distinct_lists
from docketry.operators.history import dated_order, first_last_snapshot
from docketry.plans.cohort import with_statute
from docketry.operators.joins import JoinGuardError, guarded_join
from docketry.plans.spine import load_spine
from docketry.session import cut_lineage
from docketry.sources.tables import ORDER_COL, place_in_table, read_table

log = logging.getLogger(__name__)

SPINE_KEYS = ("district", "caseid", "id")


def _spine_left(spine: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return spine.select("participant_id", *extra, *SPINE_KEYS)


def attach_one(spine: DataFrame, child: DataFrame, child_keys: Sequence[str],
               columns: dict[str, Column], name: str, spine_keys: Sequence[str] = SPINE_KEYS,
               extra: Sequence[str] = ()) -> DataFrame:
    """Guarded many-to-one attachment of ``columns`` computed on ``child``.

    Fails when no spine row matches or when a matched child key has several
    rows (exact repeats included).  NULL keys never match.
    """
    right = child.select(*[F.col(k).alias(f"_c_{k}") for k in child_keys],
                         *[c.alias(n) for n, c in columns.items()])
    left = _spine_left(spine, extra)
    joined, _ = guarded_join(left, right, list(spine_keys), [f"_c_{k}" for k in child_keys], name=name)
    return joined.select("participant_id", *extra, *columns.keys())


def _cleaned(name: str, source: str | None = None) -> Column:
    return normalize_missing(source or name)


def with_lead_statute(cases: DataFrame) -> DataFrame:
    """Add the normalised lead charge, which ``case_columns`` needs, worked out once per distinct text."""
    return with_statute(cases, "lead_charge", "lead_statute")


def case_columns() -> dict[str, Column]:
    return {
        "case_status": _cleaned("status"),
        "lead_charge": _cleaned("lead_statute"),
        "unit": _cleaned("unit"),
        "case_type": _cleaned("type"),
        "branch": _cleaned("branch"),
        "offense_from": F.col("offense_from"),
        "offense_to": F.col("offense_to"),
        "close_date": F.col("close_date"),
    }


def sentence_columns() -> dict[str, Column]:
    return {"sent_date": F.col("sent_date"), "fine": F.col("fine"), "incar_type": _cleaned("incar_type"),
            "incar_days": F.col("incar_days"), "incar_months": F.col("incar_months"),
            "incar_years": F.col("incar_years")}


def court_columns() -> dict[str, Column]:
    return {"court": _cleaned("court"), "court_number": _cleaned("court_number"),
            "court_loc": _cleaned("location"), "disposition": _cleaned("disposition"),
            "disp_reason1": _cleaned("disp_reason1"), "disp_reason2": _cleaned("disp_reason2"),
            "disp_reason3": _cleaned("disp_reason3"), "disp_date": F.col("disp_date")}


def court_history_attributes_df(spine: DataFrame, court_hist: DataFrame) -> DataFrame:
    return attach_one(spine, court_hist, ["district", "caseid", "id"], court_columns(), "court_hist")


def _restrict_to_spine(child: DataFrame, spine: DataFrame, id_col: str) -> DataFrame:
    """Child rows of spine defendants only (district squished on both sides)."""
    keys = spine.select(squish("district").alias("_sd"), F.col("caseid").alias("_sc"),
                        F.col("id").alias("_si"))
    c = child.withColumn("_d", squish("district"))
    cond = (c["caseid"] == keys["_sc"]) & (c[id_col] == keys["_si"]) & (c["_d"] == keys["_sd"])
    return c.join(keys, cond, "left_semi")


def latest_rows(child: DataFrame, keys: Sequence[str], columns: dict[str, Column], spine: DataFrame,
                count: str, whole: str | None = None) -> DataFrame:
    """The last row in file order of every key that the spine has, with the key's number of rows.

    Keys come out as ``_r0``, ``_r1``, ...; the first is the district, squished before keys are
    compared.  Only the wanted columns of the spine's own cases or participants are shuffled.
    With ``whole`` the columns stay together in one struct of that name, which later joins copy as one value.
    """
    names = [f"_r{i}" for i in range(len(keys))]
    wanted = spine.select(*[(squish(k) if i == 0 else F.col(k)).alias(n)
                            for i, (k, n) in enumerate(zip(SPINE_KEYS, names))])
    rows = child.select("*", *[(squish(k) if i == 0 else F.col(k)).alias(n) for i, (k, n) in enumerate(zip(keys, names))])
    # Numbers tell keys apart sooner than the few districts do, so rows are sorted by them first.
    order = [*names[1:], names[0]]
    # The columns are computed by the aggregate, so only for rows that the spine has.
    latest = rows.join(wanted, order, "left_semi").groupBy(*order).agg(
        F.max_by(F.struct(*[c.alias(n) for n, c in columns.items()]), place_in_table()).alias("_row"), F.count(F.lit(1)).alias(count))
    return latest.select(*names, F.col("_row").alias(whole) if whole else "_row.*", count)


def attach_latest(spine: DataFrame, child: DataFrame, keys: Sequence[str], columns: dict[str, Column], name: str,
                  extra: Sequence[str] = ()) -> DataFrame:
    """The spine's rows with ``columns`` of the last row in file order of their key in ``child``.

    Warns when matched keys have several rows; fails when no spine row matches or the number of
    rows changes.
    """
    right = latest_rows(child, keys, columns, spine, "_rows")
    left = _spine_left(spine, extra).withColumn("_d", squish("district"))
    match = [left[a] == right[f"_r{i}"] for i, a in enumerate(("_d", "caseid", "id")[:len(keys)])]
    written = cut_lineage(left.join(right, match, "left").select("participant_id", *extra, *columns, "_rows"), f"{name}-attributes")
    counts = written.agg(F.count("*").alias("rows"), F.count("_rows").alias("matched"), F.count_if(F.col("_rows") > 1).alias("repeated")).first()
    before = spine.count()
    if counts["rows"] != before:
        raise JoinGuardError(f"{name}: the join turned {before} rows into {counts['rows']}")
    if before and not counts["matched"]:
        raise JoinGuardError(f"{name}: no defendant matched")
    if counts["repeated"]:
        log.warning("%s: %d defendants have several rows under their key; the last one counts", name, counts["repeated"])
    return written.drop("_rows")


def latest_row_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case, sentence, program and court attributes of each spine defendant, the latest row of a key counting.

    Unlike the guarded attachments, repeated keys do not stop the job; the ``n_..._rows``
    columns tell how many rows each key has.
    """
    spine = load_spine(spark, base_dir)
    out = spine.select("participant_id", *SPINE_KEYS).withColumn("_d", squish("district"))
    for table, keys, columns, count in (
            ("cases", ("district", "id"), case_columns(), "n_case_rows"),
            ("sentences", ("district", "caseid", "partid"), sentence_columns(), "n_sentence_rows"),
            ("prog_cats", ("district", "caseid", "id"), {"prog_cat": _cleaned("prog_cat")}, "n_prog_cat_rows"),
            ("court_hist", ("district", "caseid", "id"), court_columns(), "n_court_rows")):
        child = read_table(spark, base_dir, table, with_order=True)
        right = latest_rows(with_lead_statute(child) if table == "cases" else child, keys, columns, spine, count)
        match = [out[a] == right[f"_r{i}"] for i, a in enumerate(("_d", "caseid", "id")[:len(keys)])]
        out = out.join(right, match, "left").drop(*[f"_r{i}" for i in range(len(keys))])
    counts = [c for c in out.columns if c.startswith("n_")]
    written = cut_lineage(out.drop("_d").fillna(0, counts).select(*[c for c in out.columns if c not in ("_d", *counts)], *counts),
                          "latest-attributes")
    if written.count() != spine.count():
        raise JoinGuardError("latest rows: the joins changed the number of defendants")
    return written


def _attach_many(spine: DataFrame, summary: DataFrame, id_col: str) -> DataFrame:
    left = spine.select("participant_id", squish("district").alias("_ld"),
                        F.col("caseid").alias("_lc"), F.col("id").alias("_li"))
    cond = (left["_ld"] == summary["_d"]) & (left["_lc"] == summary["caseid"]) & (left["_li"] == summary[id_col])
    return left.join(summary, cond, "left")


def charge_summary_by_key(spine: DataFrame, charges_in_order: DataFrame) -> DataFrame:
    """One row per defendant key (_d, caseid, id) with charge counts and ordered lists."""
    # The distinct penalty provisions come from all charges: that reads one column, without the join with the spine.
    mine = with_statute(_restrict_to_spine(charges_in_order, spine, "id"), "pent_prov", "_pent_prov", charges_in_order)
    return ordered_distinct_lists(
        mine, ["_d", "caseid", "id"],
        {"category": F.col("category"), "pent_prov": F.col("_pent_prov")},
        place_in_table(), counts={"n_crthis": F.col("crthisid"), "n_inst": F.col("instid")})


def charge_summary_df(spine: DataFrame, charges_in_order: DataFrame) -> DataFrame:
    joined = _attach_many(spine, charge_summary_by_key(spine, charges_in_order), "id")
    return joined.select("participant_id",
                         F.coalesce("n_crthis", F.lit(0)).cast("bigint").alias("n_crthis"),
                         F.coalesce("n_inst", F.lit(0)).cast("bigint").alias("n_inst"),
                         "category", "pent_prov")


STATUS_FIELDS = ("status_type", "start_date", "end_date", "custody_loc", "deten_reason", "term_reason")


def status_snapshot_by_key(spine: DataFrame, defend_stat_in_order: DataFrame) -> DataFrame:
    """One row per defendant key (_d, caseid, partid) with the status count and first/last status."""
    mine = _restrict_to_spine(defend_stat_in_order, spine, "partid")
    fields = {"status_type": normalize_missing("type"), "start_date": F.col("start_date"),
              "end_date": F.col("end_date"), "custody_loc": normalize_missing("custody_loc"),
              "deten_reason": normalize_missing("deten_reason"),
              "term_reason": normalize_missing("term_reason")}
    return first_last_snapshot(mine, ["caseid", "partid", "_d"], fields,
                               dated_order("start_date", F.col(ORDER_COL)), "n_status")


def status_snapshot_df(spine: DataFrame, defend_stat_in_order: DataFrame) -> DataFrame:
    joined = _attach_many(spine, status_snapshot_by_key(spine, defend_stat_in_order), "partid")
    cols = [f"{f}_first" for f in STATUS_FIELDS] + [f"{f}_last" for f in STATUS_FIELDS]
    return joined.select("participant_id", F.coalesce("n_status", F.lit(0)).cast("bigint").alias("n_status"),
                         *cols)


def _clean_judges(judges: DataFrame, *kept: str) -> DataFrame:
    j = judges.select(*[clean_lookup_value(c).alias(c) for c in judges.columns if c not in kept], *kept)
    return j.withColumn("judge_name", full_name("firstname", "lastname"))


def _clean_types(judge_types: DataFrame, *kept: str) -> DataFrame:
    return judge_types.select(clean_lookup_value("district").alias("_td"), clean_lookup_value("code").alias("_tc"),
                              clean_lookup_value("description").alias("judge_type"), *kept)


def judge_dimension(judges: DataFrame, judge_types: DataFrame) -> DataFrame:
    """Cleaned judges with full name and type label: district, id, judge_name, type, judge_type.

    The type label joins on (district, code); a repeated (district, code) gives
    one row per match.
    """
    j, t = _clean_judges(judges), _clean_types(judge_types)
    cond = (squish(j["district"]) == squish(t["_td"])) & (j["type"] == t["_tc"])
    return j.join(t, cond, "left").drop("_td", "_tc")


def latest_judges(judges: DataFrame, judge_types: DataFrame) -> DataFrame:
    """One row per judge key (_jd, _jid) with judge_name and judge_type.

    Both lookups come with their file order; of several rows with one key after trimming, the last counts.
    """
    j = _clean_judges(judges, ORDER_COL).select(
        squish("district").alias("_jd"), F.col("id").alias("_jid"), "judge_name", "type", ORDER_COL)
    t = _clean_types(judge_types, ORDER_COL).withColumn("_td", squish("_td"))
    j, t = last_row_per_key(j, ["_jd", "_jid"], ORDER_COL), last_row_per_key(t, ["_td", "_tc"], ORDER_COL)
    return j.join(t, (j["_jd"] == t["_td"]) & (j["type"] == t["_tc"]), "left").select("_jd", "_jid", "judge_name", "judge_type")


def judge_decode_df(court_judge: DataFrame, judges: DataFrame, judge_types: DataFrame) -> DataFrame:
    """Each assignment with unique_judge_id, judge_name and judge_type (repeats kept).

    The lookups come with their file order.
    """
    dim = latest_judges(judges, judge_types)
    cj = court_judge.withColumn("_k", F.col("judgeid").cast("string"))
    out = cj.join(dim, (squish(cj["district"]) == dim["_jd"]) & (cj["_k"] == dim["_jid"]), "left")
    return out.select("district", "caseid", "id", "judgeid", "start_date",
                      F.concat("district", F.col("judgeid").cast("string")).alias("unique_judge_id"),
                      "judge_name", "judge_type", *([ORDER_COL] if ORDER_COL in cj.columns else []))


def warn_repeated_judges(judges: DataFrame, judge_types: DataFrame) -> None:
    """Log how many keys of the two small lookups have several rows."""
    for name, keys in (("judge", _clean_judges(judges).select(squish("district"), "id")),
                       ("judge type", _clean_types(judge_types).select(squish("_td"), "_tc"))):
        repeated = keys.groupBy(*keys.columns).count().where("count > 1").count()
        if repeated:
            log.warning("%s lookup: %d keys have several rows; the last one counts", name, repeated)


def judge_summary_by_key(spine: DataFrame, court_judge: DataFrame, judges: DataFrame, judge_types: DataFrame) -> DataFrame:
    """One row per defendant key (_d, caseid, id): judge count, ordered names, first judge.

    All three tables come with their file order.  Assignments are reduced to one for each judge and
    date before names are looked up, so a defendant never collects repeated assignments.
    """
    keys = ["_d", "caseid", "id"]
    each = (_restrict_to_spine(court_judge, spine, "id").groupBy(*keys, "judgeid", "start_date")
            .agg(F.min(place_in_table()).alias("_place")))
    dim = latest_judges(judges, judge_types)
    named = each.join(dim, (each["_d"] == dim["_jd"]) & (each["judgeid"].cast("string") == dim["_jid"]), "left")
    entry = F.struct(dated_order("start_date", "_place").alias("order"), "judge_name", "judge_type")
    gathered = named.groupBy(*keys).agg(F.size(F.collect_set("judgeid")).cast("bigint").alias("n_judges"), F.collect_list(entry).alias("_all"))
    ordered = gathered.withColumn("_all", F.array_sort("_all"))
    return ordered.select(*keys, "n_judges", F.array_join(F.array_distinct("_all.judge_name"), ", ").alias("judge_list"),
                          F.col("_all")[0]["judge_name"].alias("judge_name_first"), F.col("_all")[0]["judge_type"].alias("judge_type_first"))


def judge_summary_df(spine: DataFrame, court_judge: DataFrame, judges: DataFrame, judge_types: DataFrame) -> DataFrame:
    joined = _attach_many(spine, judge_summary_by_key(spine, court_judge, judges, judge_types), "id")
    return joined.select("participant_id", F.coalesce("n_judges", F.lit(0)).cast("bigint").alias("n_judges"),
                         "judge_list", "judge_name_first", "judge_type_first")


# Queries over the stored tables --------------------------------------------------------------

def case_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_latest(load_spine(spark, base_dir), with_lead_statute(read_table(spark, base_dir, "cases", with_order=True)),
                         ("district", "id"), case_columns(), "case", extra=["case_id"])


def sentence_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_latest(load_spine(spark, base_dir), read_table(spark, base_dir, "sentences", with_order=True),
                         ("district", "caseid", "partid"), sentence_columns(), "sentence")


def program_category_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_latest(load_spine(spark, base_dir), read_table(spark, base_dir, "prog_cats", with_order=True),
                         ("district", "caseid", "id"), {"prog_cat": _cleaned("prog_cat")}, "program category")


def court_history_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return court_history_attributes_df(load_spine(spark, base_dir), read_table(spark, base_dir, "court_hist"))


def charge_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return charge_summary_df(load_spine(spark, base_dir), read_table(spark, base_dir, "charges", with_order=True))


def status_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_snapshot_df(load_spine(spark, base_dir),
                              read_table(spark, base_dir, "defend_stat", with_order=True))


def _assignment_tables(spark: SparkSession, base_dir: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, t, with_order=True) for t in ("court_judge", "judges", "judge_types")]


def decoded_assignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The judge assignments in file order with their judges' names and types."""
    return judge_decode_df(*_assignment_tables(spark, base_dir))


def judge_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    warn_repeated_judges(read_table(spark, base_dir, "judges"), read_table(spark, base_dir, "judge_types"))
    decoded = cut_lineage(decoded_assignments(spark, base_dir).drop(ORDER_COL), "judge-assignments")
    if decoded.count() != read_table(spark, base_dir, "court_judge").count():
        raise JoinGuardError("judge lookup: the joins changed the number of assignments")
    return decoded


def judge_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return judge_summary_df(load_spine(spark, base_dir), *_assignment_tables(spark, base_dir))


def judge_lookup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned judge dimension; repeated judges and repeated type labels are kept as rows."""
    dim = judge_dimension(read_table(spark, base_dir, "judges"), read_table(spark, base_dir, "judge_types"))
    return dim.select(F.concat("district", "id").alias("unique_judge_id"), "district", "id", "judge_name",
                      "type", "judge_type")


def status_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    from docketry.operators.history import sequence_history
    ds = read_table(spark, base_dir, "defend_stat", with_order=True)
    seq = sequence_history(ds, ["district", "caseid", "partid"], "start_date", ORDER_COL)
    return seq.select("district", "caseid", "partid", F.col("seq").cast("int"), "n_status", "type",
                      "start_date", "end_date")


# Expected-result SQL (DuckDB dialect) for the attachments that hold on the given tables.

def _attach_sql(table: str, key: str, columns: dict[str, str]) -> str:
    from docketry.plans.spine import SPINE_SQL, clean_sql
    squish = "trim(regexp_replace({x}, '[\\s\\x{{A0}}]+', ' ', 'g'))"
    cols = ", ".join(f"{clean_sql('c.' + src) if kind == 's' else 'c.' + src} AS {out}"
                     for out, (src, kind) in columns.items())
    return f"""
SELECT s.participant_id, {cols}
FROM ({SPINE_SQL}) s
LEFT JOIN {table} c ON {squish.format(x='c.district')} = {squish.format(x='s.district')}
                   AND c.caseid = s.caseid AND c.{key} = s.id
"""


COURT_HISTORY_ATTRIBUTES_SQL = _attach_sql("court_hist", "id", {
    "court": ("court", "s"), "court_number": ("court_number", "s"), "court_loc": ("location", "s"),
    "disposition": ("disposition", "s"), "disp_reason1": ("disp_reason1", "s"),
    "disp_reason2": ("disp_reason2", "s"), "disp_reason3": ("disp_reason3", "s"), "disp_date": ("disp_date", "d")})

JUDGE_LOOKUP_REPORT_SQL = """
WITH j AS (SELECT CASE WHEN trim(district) IN ('', 'NA') THEN NULL ELSE trim(district) END AS district,
                  CASE WHEN trim(id) IN ('', 'NA') THEN NULL ELSE trim(id) END AS id,
                  CASE WHEN trim(firstname) IN ('', 'NA') THEN NULL ELSE trim(firstname) END AS firstname,
                  CASE WHEN trim(lastname) IN ('', 'NA') THEN NULL ELSE trim(lastname) END AS lastname,
                  CASE WHEN trim(type) IN ('', 'NA') THEN NULL ELSE trim(type) END AS type FROM judges),
t AS (SELECT CASE WHEN trim(district) IN ('', 'NA') THEN NULL ELSE trim(district) END AS district,
             CASE WHEN trim(code) IN ('', 'NA') THEN NULL ELSE trim(code) END AS code,
             CASE WHEN trim(description) IN ('', 'NA') THEN NULL ELSE trim(description) END AS description
      FROM judge_types)
SELECT j.district || j.id AS unique_judge_id, j.district, j.id, j.firstname || ' ' || j.lastname AS judge_name,
       j.type, t.description AS judge_type
FROM j LEFT JOIN t ON t.district = j.district AND t.code = j.type
"""
