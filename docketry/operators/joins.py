"""Audited many-to-one joins.

A guarded join is a left join that must neither lose the link to its right
side nor multiply the left rows.  The audit is computed on key columns only:
the right side is reduced to one row per key with its row count, the left side
to one row per key with its row count, and the two small key tables are joined
once.  This one aggregate answers every question of the audit, so checking a
join costs a key-only shuffle instead of materialising the joined rows twice.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docketry.functions.clean import squish

log = logging.getLogger(__name__)


class JoinGuardError(RuntimeError):
    """A guarded join matched nothing or would have changed the left row count."""


@dataclass
class JoinAudit:
    left_rows: int
    matched_rows: int
    unmatched_keys: int
    duplicate_right_keys: int
    rows_after: int
    sample_unmatched: list


def harmonize_keys(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Squish white space in string keys and cast both sides to string when their types differ."""
    for side, keys in (("left", left_keys), ("right", right_keys)):
        df = left if side == "left" else right
        missing = [k for k in keys if k not in df.columns]
        if missing:
            raise JoinGuardError(f"{side} side lacks key columns {missing}")
    ltypes = dict((f.name, f.dataType) for f in left.schema.fields)
    rtypes = dict((f.name, f.dataType) for f in right.schema.fields)
    for lk, rk in zip(left_keys, right_keys):
        lt, rt = ltypes[lk], rtypes[rk]
        if lt != rt:
            left = left.withColumn(lk, F.col(lk).cast("string"))
            right = right.withColumn(rk, F.col(rk).cast("string"))
            lt = rt = StringType()
        if isinstance(lt, StringType):
            left = left.withColumn(lk, squish(lk))
            right = right.withColumn(rk, squish(rk))
    return left, right


def key_audit(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
              right_keys: Sequence[str]) -> DataFrame:
    """One row: left_rows, matched_rows, unmatched_keys, duplicate_right_keys, rows_after.

    NULL keys match nothing.  ``rows_after`` is what a left join would return:
    each left row counts as the larger of one and its number of matches.
    """
    lk = [f"_l{i}" for i in range(len(left_keys))]
    lcount = left.groupBy(*[F.col(k).alias(a) for k, a in zip(left_keys, lk)]).agg(
        F.count(F.lit(1)).alias("_nl"))
    rcount = right.groupBy(*[F.col(k).alias(a) for k, a in zip(right_keys, lk)]).agg(
        F.count(F.lit(1)).alias("_nr"))
    cond = [lcount[a] == rcount[a] for a in lk]
    both = lcount.join(rcount, cond, "full")
    nr = F.coalesce(F.col("_nr"), F.lit(0))
    matched = F.col("_nl").isNotNull() & F.col("_nr").isNotNull()
    return both.agg(
        F.coalesce(F.sum("_nl"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("_nl"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.count_if(F.col("_nl").isNotNull() & F.col("_nr").isNull()).cast("bigint").alias("unmatched_keys"),
        F.count_if(F.col("_nr") > 1).cast("bigint").alias("duplicate_right_keys"),
        F.coalesce(F.sum(F.col("_nl") * F.greatest(nr, F.lit(1))), F.lit(0)).cast("bigint").alias("rows_after"),
    )


def unmatched_keys(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                   right_keys: Sequence[str]) -> DataFrame:
    """Distinct left keys without a match on the right."""
    cond = [left[a].eqNullSafe(right[b]) & right[b].isNotNull() for a, b in zip(left_keys, right_keys)]
    return left.join(right, cond, "left_anti").select(*left_keys).distinct()


def first_keys(df: DataFrame, keys: Sequence[str], count: int = 10) -> list[tuple]:
    """The first distinct keys in key order, for messages."""
    return [tuple(r) for r in df.select(*keys).distinct().orderBy(*keys).limit(count).collect()]


def check_audit(name: str, audit: JoinAudit, warn_duplicates: bool = True) -> None:
    """Apply the guard rules to an audit: fail on no match or on added rows, warn on duplicates."""
    if audit.matched_rows == 0:
        raise JoinGuardError(f"{name}: no left row matched; unmatched keys include {audit.sample_unmatched}")
    if warn_duplicates and audit.duplicate_right_keys:
        log.warning("%s: %d right keys occur more than once", name, audit.duplicate_right_keys)
    if audit.rows_after != audit.left_rows:
        raise JoinGuardError(
            f"{name}: the join would turn {audit.left_rows} rows into {audit.rows_after}; "
            "a matched right key is duplicated")


def left_join_on(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                 right_keys: Sequence[str]) -> DataFrame:
    """Plain left join after key harmonisation; right key columns are dropped."""
    left, right = harmonize_keys(left, right, left_keys, right_keys)
    renamed = [f"_rk{i}" for i in range(len(right_keys))]
    for k, a in zip(right_keys, renamed):
        right = right.withColumnRenamed(k, a)
    cond = [left[k] == right[a] for k, a in zip(left_keys, renamed)]
    return left.join(right, cond, "left").drop(*renamed)


def guarded_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                 right_keys: Sequence[str] | None = None, name: str = "join",
                 warn_duplicates: bool = True) -> tuple[DataFrame, JoinAudit]:
    """Left join ``right`` onto ``left``, refusing to match nothing or to add rows.

    Steps: keys must exist on both sides; string keys are squished and types
    aligned; the join fails when no left row matches (naming up to ten
    unmatched keys); duplicate right keys are reported; the join fails when
    any matched key is duplicated, since that would add rows.  Right-side key
    columns are dropped from the result, and the cleaned left keys are kept.
    """
    right_keys = list(right_keys or left_keys)
    left, right = harmonize_keys(left, right, left_keys, right_keys)
    row = key_audit(left, right, left_keys, right_keys).collect()[0]
    sample = []
    if row["matched_rows"] == 0:
        sample = first_keys(unmatched_keys(left, right, left_keys, right_keys), left_keys)
    audit = JoinAudit(row["left_rows"], row["matched_rows"], row["unmatched_keys"],
                      row["duplicate_right_keys"], row["rows_after"], sample)
    check_audit(name, audit, warn_duplicates)
    return left_join_on(left, right, left_keys, right_keys), audit
