"""The immigration cohort: cases with at least one listed statute among their charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.citations import IMMIGRATION_CODES, in_code_list, normalize_citation
from docketry.functions.clean import squish
from docketry.functions.keys import case_id
from docketry.operators.aggregate import first_row_per_key
from docketry.session import cut_lineage, new_run_dir, output_root
from docketry.sources.tables import ORDER_COL, place_in_table, read_table

CASE_KEYS = ("district", "caseid")


def citation_map(df: DataFrame, raw: str) -> DataFrame:
    """The distinct non-NULL raw citations of a column: ``_raw``, ``_statute`` and ``_hit`` (on the code list).

    Citations are drawn from a small vocabulary, so the regular expressions of
    the normalisation run once per distinct text instead of once per row; the
    distinct step is combined map-side before any shuffle.
    """
    raws = (df.filter(F.col(raw).isNotNull()).groupBy(F.col(raw).alias("_raw"))
              .agg(F.count(F.lit(1)).alias("_n")))
    # Guarding on the aggregate's count keeps the normalisation (and any filter on it)
    # above the aggregate: Catalyst would otherwise push it down to every row.
    statute = F.when(F.col("_n") > 0, normalize_citation("_raw"))
    # Written once, the map has a known size: Spark broadcasts it below the session's bound
    # instead of shuffling all charges by their text.
    return cut_lineage(raws.select("_raw", statute.alias("_statute"))
                           .withColumn("_hit", in_code_list("_statute")), "citations")


def with_statute(charges: DataFrame, raw: str = "charge", out: str = "statute", source: DataFrame | None = None) -> DataFrame:
    """Add the normalised citation of ``raw`` by joining the distinct-citation map.

    ``source`` is a table that holds all these citations and is cheaper to read than ``charges``.
    AQE turns the join into a broadcast once it has measured the map, and splits
    skewed partitions of a very frequent citation otherwise.
    """
    m = citation_map(charges if source is None else source, raw).drop("_hit")
    joined = charges.join(m, F.col(raw) == F.col("_raw"), "left").drop("_raw")
    return joined.withColumnRenamed("_statute", out)


def cohort_keys(charges: DataFrame) -> DataFrame:
    """(district, caseid) of every charge row holding a listed statute; repeats are not removed here,
    the semi joins that consume the keys do not need them unique."""
    hits = citation_map(charges, "charge").filter("_hit").select("_raw")
    return charges.join(hits, F.col("charge") == F.col("_raw"), "left_semi").select(*CASE_KEYS)


def select_cohort_df(charges_in_order: DataFrame) -> DataFrame:
    """One row per selected case: case_id, district, caseid and the list of all its charges.

    The charge list joins the case's distinct normalised charges in order of
    first appearance, a NULL charge printing as 'NA'.  The hit flag and the
    list come out of the same aggregation, so the charges are scanned once, and
    only the lists of selected cases are put in order.
    """
    firsts = with_statute(charges_in_order).groupBy(*CASE_KEYS, "statute").agg(F.min(place_in_table()).alias("_first"))
    cases = firsts.groupBy(*CASE_KEYS).agg(F.bool_or(in_code_list("statute")).alias("_hit"), F.collect_list(F.struct("_first", "statute")).alias("_charges"))
    charges_list = F.array_join(F.array_sort("_charges")["statute"], ", ", "NA")
    return cases.filter("_hit").select(case_id().alias("case_id"), *CASE_KEYS, charges_list.alias("charges_list"))


def select_cohort(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Select the cohort and write it as a table of this run; return the written table."""
    return write_cohort(spark, base_dir, new_run_dir(out_root or output_root(spark), "cohort"))


def write_cohort(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    select_cohort_df(read_table(spark, base_dir, "charges", with_order=True)).write.parquet(path)
    return spark.read.parquet(path)


def covering_statutes(statute: str, codes: Sequence[str] = IMMIGRATION_CODES) -> Column:
    """The listed statutes that a normalised citation falls under: itself and every level above it.

    ``8 U.S.C. § 1324(a)(2)`` lies under ``8 U.S.C. § 1324(a)`` and ``8 U.S.C. § 1324``.
    """
    levels = F.split(statute, r"(?=\()")
    above = F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.array_join(F.slice(levels, F.lit(1), n), ""))
    return F.filter(above, lambda s: s.isin(list(codes)))


def subsection_cohort(spark: SparkSession, base_dir: str, out_root: str | None = None, codes: Sequence[str] = IMMIGRATION_CODES) -> DataFrame:
    """Cases charged under a listed statute or any of its subsections, written as a table of this run.

    ``in_exact_cohort`` is false for the cases that ``select_cohort`` misses, as it compares whole
    citations.  Statutes are looked up once per distinct citation.
    """
    charges = read_table(spark, base_dir, "charges")
    covered = citation_map(charges, "charge").select("_raw", "_statute", "_hit", covering_statutes("_statute", codes).alias("_codes")).where(F.size("_codes") > 0)
    found = charges.join(covered, F.col("charge") == F.col("_raw")).groupBy(*CASE_KEYS).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_codes")))).alias("statutes"),
        F.array_sort(F.collect_set("_statute")).alias("charges"), F.bool_or("_hit").alias("in_exact_cohort"))
    path = new_run_dir(out_root or output_root(spark), "subsection-cohort")
    found.select(case_id().alias("case_id"), *CASE_KEYS, "statutes", "charges", "in_exact_cohort").write.parquet(path)
    return spark.read.parquet(path)


def normalize_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw citation of charges and cases with its normalised form and cohort flag."""
    charges = read_table(spark, base_dir, "charges")
    cases = read_table(spark, base_dir, "cases")
    raws = (charges.select(F.col("charge").alias("raw"))
            .unionByName(charges.select(F.col("pent_prov").alias("raw")))
            .unionByName(cases.select(F.col("lead_charge").alias("raw")))
            .filter(F.col("raw").isNotNull()).distinct())
    norm = normalize_citation("raw")
    return raws.select("raw", norm.alias("normalized"), in_code_list(norm).alias("in_code_list"))


def cohort_charge_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every charge row whose normalised statute is on the code list, repeats kept."""
    charges = with_statute(read_table(spark, base_dir, "charges"))
    return (charges.filter(in_code_list("statute"))
                   .select("district", "caseid", "id", "charge", "statute"))


def first_charge_per_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each cohort case, its first listed-statute charge row in file order."""
    charges = with_statute(read_table(spark, base_dir, "charges", with_order=True))
    hits = charges.filter(in_code_list("statute")).select(
        "district", "caseid", "id", "crthisid", "charge", "statute", ORDER_COL)
    first = first_row_per_key(hits, list(CASE_KEYS), ORDER_COL)
    return first.select("district", "caseid", "id", "crthisid", "charge", "statute")


def case_key() -> F.Column:
    """One string per case for sketches: district and caseid joined by a control character."""
    return F.concat_ws("\u0001", F.col("district"), F.col("caseid").cast("string"))


def approx_statute_frequency(spark: SparkSession, base_dir: str, share: float = 0.001,
                             lg_k: int = 16) -> DataFrame:
    """Estimated distinct cases per normalised statute, for statutes on at least ``share`` of cases.

    Each statute's cases go into a mergeable HLL sketch (relative error about
    0.4% at ``lg_k`` 16, exact for small groups); sketches are built map-side, so
    no (statute, case) pair is shuffled.  A rollup gives the all-cases sketch in
    the same pass, read back as a scalar subquery.  The cut-off sits between
    ``share`` and ``share / 2`` so the estimate's error cannot move a statute
    across either bound.
    """
    charges = with_statute(read_table(spark, base_dir, "charges"))
    sketches = (charges.rollup("statute")
                       .agg(F.grouping("statute").alias("_all"),
                            F.hll_sketch_estimate(F.hll_sketch_agg(case_key(), lg_k)).alias("n_cases")))
    total = sketches.filter(F.col("_all") == 1).select("n_cases").scalar()
    per = sketches.filter((F.col("_all") == 0) & F.col("statute").isNotNull())
    return per.filter(F.col("n_cases") >= F.lit(0.75 * share) * total).select(
        "statute", F.col("n_cases").cast("bigint").alias("n_cases"))


def unmatched_case_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charge cases with no case record, with their charge row count."""
    charges = read_table(spark, base_dir, "charges")
    cases = read_table(spark, base_dir, "cases")
    per_case = (charges.groupBy("district", "caseid").agg(F.count(F.lit(1)).alias("n_charges"))
                       .withColumn("_d", squish("district")))
    known = cases.select(squish("district").alias("_cd"), F.col("id").alias("_cid"))
    cond = (per_case["_d"] == known["_cd"]) & (per_case["caseid"] == known["_cid"])
    return per_case.join(known, cond, "left_anti").select("district", "caseid", "n_charges")


# Expected-result SQL (DuckDB dialect) stating what the cohort queries return, over the tables as views.

def citation_sql(x: str) -> str:
    """SQL text of the citation normalisation applied to the SQL expression ``x``."""
    head = r"^[^:]*:\s*"
    title = f"(CASE WHEN regexp_matches({x}, '^[0-9]') THEN ltrim(regexp_extract({x}, '^([0-9]+)', 1), '0') END)"
    sec = f"ltrim(regexp_extract({x}, '{head}([0-9A-Za-z()]+)', 1), '0')"
    section = (f"(CASE WHEN NOT regexp_matches({x}, '{head}[0-9A-Za-z()]') THEN NULL "
               f"WHEN strpos({sec}, '(') > 0 THEN {sec} "
               f"WHEN regexp_matches({sec}, '^[0-9]') THEN regexp_extract({sec}, '^([0-9]+)', 1) || "
               f"regexp_replace(regexp_replace({sec}, '^[0-9]+', ''), '([A-Za-z]|[0-9]+)', '(\\1)', 'g') END)")
    return f"(CASE WHEN {title} IS NOT NULL AND {section} IS NOT NULL THEN {title} || ' U.S.C. § ' || {section} ELSE {x} END)"


CODE_LIST_SQL = "(" + ", ".join(f"'{c}'" for c in IMMIGRATION_CODES) + ")"

NORMALIZED_CITATIONS_SQL = f"""
SELECT raw, {citation_sql('raw')} AS normalized, coalesce({citation_sql('raw')} IN {CODE_LIST_SQL}, false) AS in_code_list
FROM (SELECT DISTINCT raw FROM (SELECT charge AS raw FROM charges UNION ALL SELECT pent_prov FROM charges
                                UNION ALL SELECT lead_charge FROM cases) WHERE raw IS NOT NULL)
"""

COHORT_CHARGE_ROWS_SQL = f"""
SELECT district, caseid, id, charge, statute
FROM (SELECT district, caseid, id, charge, {citation_sql('charge')} AS statute FROM charges)
WHERE statute IN {CODE_LIST_SQL}
"""

SQUISH_SQL = "trim(regexp_replace({x}, '[\\s\\x{{A0}}]+', ' ', 'g'))"

UNMATCHED_CASE_KEYS_SQL = f"""
SELECT c.district, c.caseid, count(*) AS n_charges FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM cases k WHERE {SQUISH_SQL.format(x='k.district')} = {SQUISH_SQL.format(x='c.district')}
                  AND k.id = c.caseid)
GROUP BY c.district, c.caseid
"""
