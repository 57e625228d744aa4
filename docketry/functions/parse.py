"""Parsing of text fields: dates, numbers, timestamps, and byte-exact UTF-8 repair.

Raw release lines are bytes.  They are handled as ISO-8859-1 strings, in which
every byte is exactly one character, so that byte positions become character
positions and regular expressions can reason about single bytes.  Fields are
converted back to UTF-8 only after slicing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names and three-letter abbreviations, in calendar order.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

# One well-formed UTF-8 multi-byte sequence, written over bytes seen as ISO-8859-1 characters.
_UTF8_MULTIBYTE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
# From where the previous match ended: valid text (kept whole, never backtracked) then one bad byte.
_NEXT_BAD_BYTE = r"\G((?:[\x00-\x7F]|" + _UTF8_MULTIBYTE + r")*+)[\x80-\xFF]"
_HIGH_BYTE = r"[\x80-\xFF]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_as_text(binary: Column | str) -> Column:
    """View a binary column as text with one character per byte."""
    return F.decode(_col(binary), "ISO-8859-1")


def strip_trailing_cr(byte_text: Column | str) -> Column:
    return F.regexp_replace(_col(byte_text), r"\r$", "")


def count_invalid_utf8(byte_text: Column | str) -> Column:
    """Number of bytes that are not part of a well-formed UTF-8 sequence."""
    t = _col(byte_text)
    return (F.length(t) - F.length(F.regexp_replace(t, _NEXT_BAD_BYTE, "$1"))).cast("int")


def repair_utf8(byte_text: Column | str) -> Column:
    """Decode bytes (seen as ISO-8859-1 text) as UTF-8, each invalid byte becoming '?'.

    Pure-ASCII text is returned as is; other text is rewritten by one regular
    expression that walks the well-formed sequences and replaces every byte
    that is not part of one.  Everything stays in the JVM.
    """
    t = _col(byte_text)
    fixed = F.regexp_replace(t, _NEXT_BAD_BYTE, "$1?")
    return F.when(t.rlike(_HIGH_BYTE), F.decode(F.encode(fixed, "ISO-8859-1"), "UTF-8")).otherwise(t)


def month_number(name: Column | str) -> Column:
    """1-12 for an English month name or three-letter abbreviation in any case, else NULL."""
    n = F.lower(_col(name))
    expr = None
    for i, full in enumerate(MONTH_NAMES, start=1):
        hit = n.isin(full, full[:3])
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr


def parse_dmy_date(text: Column | str) -> Column:
    """'D-MON-YYYY' (abbreviated or full month name, any case) to a date; anything else NULL."""
    t = _col(text)
    pattern = r"^([0-9]{1,2})-([A-Za-z]+)-([0-9]{4})$"
    day = F.regexp_extract(t, pattern, 1)
    month = month_number(F.regexp_extract(t, pattern, 2))
    year = F.regexp_extract(t, pattern, 3)
    iso = F.concat_ws("-", year, month.cast("string"), day)
    return F.when(t.rlike(pattern) & month.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))


def parse_iso_timestamp_utc(text: Column | str) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' read as UTC, whatever the session time zone; else NULL."""
    t = _col(text)
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(t, F.lit("+0000")),
                                         F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))


def strip_grouping(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), ",", "")


def parse_double(text: Column | str) -> Column:
    """A number that may carry grouping commas; unparsable text is NULL."""
    t = strip_grouping(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), t.try_cast("double"))


def parse_long(text: Column | str) -> Column:
    """An integer that may carry grouping commas; unparsable text is NULL."""
    t = strip_grouping(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def parse_int(text: Column | str) -> Column:
    t = strip_grouping(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def first_integer(text: Column | str, after: str) -> Column:
    """The signed integer (grouping commas allowed) that follows the regex ``after``."""
    raw = F.regexp_extract(_col(text), after + r"\s*([+-]?[0-9][0-9,]*)", 1)
    return F.when(raw != "", parse_long(raw))
