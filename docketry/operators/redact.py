"""Masking of personal and identifying columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REDACTED = "*"

# Personal and identifying columns masked before a table leaves the secure area, per table.
REDACTION_POLICY: dict[str, tuple[str, ...]] = {
    "participants": ("employer_desc", "cats_asset_id", "off_city", "home_zipcode", "home_city", "home_county"),
    "cases": ("dcmns_number",),
    "sentences": ("related_flu_usao",),
    "court_hist": ("court_number",),
    "defend_stat": ("bond_provider",),
    "judges": ("lastname", "firstname", "courtroom"),
}


def redact_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace every non-NULL value of the listed columns by '*' (an empty string too).

    NULL stays NULL, masked columns become strings, and listed columns that the
    table lacks are ignored.  The operation is idempotent and keeps the NULL
    pattern, so a masked table can be masked again safely.
    """
    targets = {c.lower() for c in columns}
    return df.select(*[
        F.when(F.col(n).isNotNull(), F.lit(REDACTED)).cast("string").alias(n) if n.lower() in targets
        else F.col(n) for n in df.columns])
