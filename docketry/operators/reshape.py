"""Unions and pivots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_source(frames: Sequence[DataFrame], source_col: str | None = None) -> DataFrame:
    """UNION ALL by name, padding absent columns with NULL, optionally tagging each input's position."""
    tagged = [f.withColumn(source_col, F.lit(str(i))) if source_col else f
              for i, f in enumerate(frames, start=1)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def pivot_long(df: DataFrame, ids: Sequence[str] = (), name_col: str = "variable", value_col: str = "value") -> DataFrame:
    """Every non-id column to (variable, value) rows; the columns must share a type."""
    return df.unpivot(list(ids), [c for c in df.columns if c not in ids], name_col, value_col)
