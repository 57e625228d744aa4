"""Grouped aggregations that keep first-seen order and stay skew-safe.

Ordered distinct lists are built in two steps: first the earliest position of
every (group, value) pair, which Spark pre-aggregates on the map side, then one
short list per group.  A group therefore never collects its raw rows, only its
distinct values, however many rows a hot group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.operators.reshape import pivot_long


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def ordered_distinct_lists(df: DataFrame, keys: Sequence[str], values: dict[str, Column],
                           order: Column | str, sep: str = ", ", null_token: str | None = None,
                           counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per key with, for each entry of ``values``, its distinct values joined by ``sep``
    in order of first appearance by ``order``.

    NULL values print as ``null_token`` when one is given and are left out
    otherwise (a group whose values are all NULL gets '').  ``counts`` adds
    exact distinct counts of non-NULL values.  All lists and counts come from a
    single scan: the inputs are exploded into (kind, value) pairs, reduced to
    their first position, then gathered per group.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    counts = counts or {}
    items = [F.struct(F.lit(name).alias("k"), v.cast("string").alias("v"))
             for name, v in {**values, **counts}.items()]
    pairs = (df.select(*_cols(keys), order_col.alias("_o"), F.explode(F.array(*items)).alias("_kv"))
               .select(*_cols(keys), "_o", F.col("_kv.k").alias("_k"), F.col("_kv.v").alias("_v")))
    firsts = pairs.groupBy(*keys, "_k", "_v").agg(F.min("_o").alias("_o"))
    aggs = []
    for name in values:
        entries = F.collect_list(F.when(F.col("_k") == name, F.struct("_o", "_v")))
        ordered = F.transform(F.array_sort(entries), lambda s: s["_v"])
        if null_token is None:
            joined = F.array_join(ordered, sep)
        else:
            joined = F.array_join(ordered, sep, null_token)
        aggs.append(joined.alias(name))
    for name in counts:
        # (group, kind, value) is already distinct here, so counting rows counts distinct values.
        aggs.append(F.count_if((F.col("_k") == name) & F.col("_v").isNotNull()).alias(name))
    return firsts.groupBy(*keys).agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n_rows") -> DataFrame:
    """Key combinations that occur more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def first_row_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """The whole first row of every key by ``order``.

    ``min_by`` over a struct is a partial aggregate, so a hot key is reduced on
    the map side instead of being sorted in one task.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order_col).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def last_row_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The whole last row of every key by ``order``, its NULLs included."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def missing_profile(df: DataFrame, name_col: str = "variable", value_col: str = "percent_missing") -> DataFrame:
    """Percent NULL of every column, computed in one pass and returned as rows; NULL for an empty table."""
    shares = [F.try_divide(F.lit(100.0) * F.count_if(F.col(c).isNull()), F.count("*")).alias(c) for c in df.columns]
    return pivot_long(df.agg(*shares), (), name_col, value_col)
