"""Dated histories: numbering rows in date order and first/last snapshots.

Histories sort by date ascending with undated rows last and ties broken by
file order.  Neither operator sorts an entity's whole history in one task:
the snapshot is an aggregation (``min_by``/``max_by`` over a struct), which
Spark evaluates partially on the map side, and numbering cuts every history
into contiguous pieces over range partitions and adds up piece sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.session import cut_lineage


def dated_order(date_col: str, tie_breaker: Column | str) -> Column:
    """Sort key: dated rows first in date order, undated rows last, then the tie breaker."""
    tb = F.col(tie_breaker) if isinstance(tie_breaker, str) else tie_breaker
    return F.struct(F.col(date_col).isNull().alias("undated"), F.col(date_col).alias("d"), tb.alias("t"))


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], seq_col: str = "seq",
                    size_col: str | None = None, pieces: int | None = None) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order``; with ``size_col`` add the group's row count.

    ``order`` must tell apart every two rows of a group (end it with a row
    position such as the file order).  Rows are range-partitioned on the keys
    and the order, so a group holding a large share of all rows is cut into
    contiguous pieces spread over up to ``pieces`` partitions (default: the
    shuffle partition count).  Each piece is numbered by a window over (piece,
    group), which never holds more than one partition's rows; the numbered
    pieces are written once as a lineage cut, so the piece ids are fixed for the
    steps that follow.  A piece's offset is the sum of the sizes of the group's
    earlier pieces: a running sum over at most ``pieces`` rows per group.
    NULL keys form groups of their own.
    """
    spark = df.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *key_cols, *order).withColumn("_piece", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_piece", *keys).orderBy(*order)))
    fixed = cut_lineage(local, "numbered_pieces")
    sizes = fixed.groupBy(*keys, "_piece").agg(F.max("_local").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_piece").alias("_o_piece"),
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy(*keys)).alias("_size"))
    cond = [fixed[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys] + [fixed["_piece"] == offsets["_o_piece"]]
    out = (fixed.join(offsets, cond)
                .withColumn(seq_col, (F.col("_off") + F.col("_local")).cast("int")))
    if size_col:
        out = out.withColumn(size_col, F.col("_size").cast("int"))
    return out.drop("_piece", "_local", "_off", "_size", *[f"_o_{k}" for k in keys], "_o_piece")


def sequence_history(df: DataFrame, keys: Sequence[str], date_col: str, tie_breaker: Column | str,
                     seq_col: str = "seq", size_col: str = "n_status") -> DataFrame:
    """Number each entity's rows 1, 2, ... in date order (undated last, ties by ``tie_breaker``)
    and add the entity's row count."""
    tb = F.col(tie_breaker) if isinstance(tie_breaker, str) else tie_breaker
    return number_in_order(df, keys, [F.col(date_col).asc_nulls_last(), tb.asc()], seq_col, size_col)


def first_last_snapshot(df: DataFrame, keys: Sequence[str], fields: dict[str, Column | str],
                        order: Column, count_col: str = "n_status") -> DataFrame:
    """One row per entity: its row count, the first row's fields (``<name>_first``) and the
    last row's fields (``<name>_last``, only when the entity has more than one row).

    Every output column exists even when no entity has two rows.
    """
    cols = {k: (F.col(v) if isinstance(v, str) else v) for k, v in fields.items()}
    row = F.struct(*[c.alias(k) for k, c in cols.items()])
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col),
                                F.min_by(row, order).alias("_first"),
                                F.max_by(row, order).alias("_last"))
    many = F.col(count_col) > 1
    out = [F.col(k) for k in keys] + [F.col(count_col)]
    out += [F.col("_first")[k].alias(f"{k}_first") for k in cols]
    out += [F.when(many, F.col("_last")[k]).alias(f"{k}_last") for k in cols]
    return agg.select(*out)
