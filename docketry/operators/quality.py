"""Named data-quality rules evaluated in one pass, reported as a table.

A rule is a boolean Column.  Row rules are judged once per row; table rules
are aggregate expressions judged once.  A NULL outcome is no verdict: it is
counted in ``n_null``, neither a pass nor a failure.  All rules of a gate are
computed by a single aggregation, so a gate costs one job however many rules
it holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class RuleViolation(RuntimeError):
    """Raised by :func:`enforce` with every rule that failed."""


@dataclass(frozen=True)
class Rule:
    name: str
    expr: Column
    table_level: bool = False


def not_null(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"not_null_{col}", F.col(col).isNotNull())


def not_all_null(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"not_all_null_{col}", F.count(F.col(col)) > 0, table_level=True)


def distinct_count_is(col: str, n: int, name: str | None = None) -> Rule:
    """Exactly ``n`` distinct values; NULL counts as one value."""
    return Rule(name or f"distinct_{col}_{n}", F.count_distinct(F.struct(F.col(col))) == n, table_level=True)


def in_range(col: str, lo: Column, hi: Column, name: str | None = None) -> Rule:
    c = F.col(col)
    return Rule(name or f"range_{col}", (c >= lo) & (c <= hi))


def _report_row(name: str, counts: DataFrame) -> DataFrame:
    return counts.select(F.lit(name).alias("rule"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("items", "passes", "fails", "n_null")])


def unique_rule(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Report row of a uniqueness rule: every row of a repeated key fails; a NULL key part gives
    no verdict.

    Computed from per-key row counts (a partial aggregate), so a very frequent key
    is counted map-side instead of being gathered by a window in one task.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", null_key)
    counts = per_key.agg(
        F.sum("_n").alias("items"),
        F.sum(F.when(~F.col("_null") & (F.col("_n") == 1), F.col("_n"))).alias("passes"),
        F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))).alias("fails"),
        F.sum(F.when(F.col("_null"), F.col("_n"))).alias("n_null"))
    return _report_row(name, counts)


def group_count_rule(df: DataFrame, keys: Sequence[str], value: str, stored: str, name: str) -> DataFrame:
    """Report row of a rule that each row's ``stored`` count equals the number of distinct
    ``value`` in its group (NULL counted as a value); a NULL stored count gives no verdict.

    Both sides are aggregates over the group keys (distinct values are reduced
    map-side), joined one row per group, so no group is ever held in one task.
    """
    distinct = (df.groupBy(*keys, value).agg(F.lit(1).alias("_x"))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")))
    stored_counts = df.groupBy(*keys, stored).agg(F.count(F.lit(1)).alias("_n"))
    both = stored_counts.join(distinct, [stored_counts[k].eqNullSafe(distinct[k]) for k in keys])
    ok = F.col(stored) == F.col("_d")
    counts = both.agg(F.sum("_n").alias("items"), F.sum(F.when(ok, F.col("_n"))).alias("passes"),
                      F.sum(F.when(~ok, F.col("_n"))).alias("fails"),
                      F.sum(F.when(ok.isNull(), F.col("_n"))).alias("n_null"))
    return _report_row(name, counts)


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate ``rules`` over ``df`` in one aggregation: rule, items, passes, fails, n_null."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, r in enumerate(rules):
        if r.table_level:
            aggs.append(r.expr.alias(f"_t{i}"))
        else:
            aggs += [F.count_if(r.expr).alias(f"_p{i}"), F.count_if(~r.expr).alias(f"_f{i}"),
                     F.count_if(r.expr.isNull()).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    entries = []
    for i, r in enumerate(rules):
        if r.table_level:
            t = F.col(f"_t{i}")
            entries.append(F.struct(F.lit(r.name).alias("rule"), F.lit(1).cast("bigint").alias("items"),
                                    F.when(t, 1).otherwise(0).cast("bigint").alias("passes"),
                                    F.when(~t, 1).otherwise(0).cast("bigint").alias("fails"),
                                    F.when(t.isNull(), 1).otherwise(0).cast("bigint").alias("n_null")))
        else:
            entries.append(F.struct(F.lit(r.name).alias("rule"), F.col("_rows").cast("bigint").alias("items"),
                                    F.col(f"_p{i}").cast("bigint").alias("passes"),
                                    F.col(f"_f{i}").cast("bigint").alias("fails"),
                                    F.col(f"_n{i}").cast("bigint").alias("n_null")))
    return wide.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def enforce(report: DataFrame, gate: str = "validation") -> DataFrame:
    """Stop with every failed rule listed; return the report when all rules hold."""
    rows = report.filter(F.col("fails") > 0).collect()
    if rows:
        listing = ", ".join(f"{r['rule']} ({r['fails']} of {r['items']})" for r in rows)
        raise RuleViolation(f"{gate} failed: {listing}")
    return report
