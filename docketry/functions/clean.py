"""Missing-value and white-space normalisation of string columns."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Sentinel text that data tables use for "missing"; compared after trimming, in any case.
MISSING_TOKENS = ("", "na", "n/a", "null", ".")

# Sentinel text of the judge lookups; compared after trimming, case-sensitive.
LOOKUP_MISSING_TOKENS = ("", "NA")

# The Unicode White_Space characters: tab to carriage return, space, next line, no-break space,
# ogham space mark, en quad to hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# The same characters as a Java regex class, for collapsing inner runs.
_SPACE_RUN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bare_edges(c: Column) -> Column:
    """True if the text begins and ends with a visible ASCII character, so that there is nothing to trim.

    Most values do, and comparing bytes takes a fraction of the time of trimming by a character set.
    """
    return (c >= "!") & (c < "\x7f") & F.substring(c, -1, 1).between("!", "~")


def _without_space(c: Column) -> Column:
    """True if the text is all ASCII and holds no white space."""
    return reduce(and_, [~c.contains(space) for space in "\t\n\u000b\f\r "], F.octet_length(c) == F.length(c))


def _in_any_case(tokens: Iterable[str]) -> list[str]:
    """Every way to write short ASCII tokens in capital and small letters, so that no value has to be lowered."""
    return sorted({"".join(letters) for token in tokens for letters in product(*[(c.lower(), c.upper()) for c in token])})


def _trimmed(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    ``btrim`` with a character set strips both edges in one pass, without the
    cost of a regular expression that retries a trailing-space match at every
    position of the text.
    """
    text = _col(c)
    return F.when(_bare_edges(text), text).otherwise(_trimmed(text))


def squish(c: Column | str) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    text = _col(c)
    return F.when(_without_space(text), text).otherwise(F.btrim(F.regexp_replace(text, _SPACE_RUN, " "), F.lit(" ")))


def normalize_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS,
                      case_sensitive: bool = False) -> Column:
    """Trimmed text, or NULL when the trimmed text is a missing-value token.

    ``*`` (present but redacted) is a value, not missing.
    """
    missing = list(tokens) if case_sensitive else _in_any_case(tokens)

    def kept(t: Column) -> Column:
        return F.when(~t.isin(missing), t)

    text = _col(c)
    return F.when(_bare_edges(text), kept(text)).otherwise(kept(_trimmed(text)))


def clean_lookup_value(c: Column | str) -> Column:
    """Lookup-table policy: trimmed, and '' or 'NA' (exact case) become NULL."""
    return normalize_missing(c, LOOKUP_MISSING_TOKENS, case_sensitive=True)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_strings(df: DataFrame, columns: Iterable[str] | None = None,
                  fn=normalize_missing) -> DataFrame:
    """Apply ``fn`` to the listed string columns (default: all of them) in one projection."""
    targets = set(string_columns(df))
    if columns is not None:
        targets &= set(columns)
    return df.select(*[fn(F.col(n)).alias(n) if n in targets else F.col(n) for n in df.columns])


def clean_participants(participants: DataFrame) -> DataFrame:
    """Every string column of the participant table with sentinels made NULL and edges trimmed."""
    return clean_strings(participants)
