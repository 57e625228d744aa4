"""Statute citations: raw charge codes to 'title U.S.C. § section', and the cohort code list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The immigration code list: the 50 statutes, as normalised citations, that put a case in the cohort.
IMMIGRATION_CODES: tuple[str, ...] = (
    "18 U.S.C. § 1015",
    "18 U.S.C. § 1421",
    "18 U.S.C. § 1422",
    "18 U.S.C. § 1423",
    "18 U.S.C. § 1424",
    "18 U.S.C. § 1425",
    "18 U.S.C. § 1426",
    "18 U.S.C. § 1427",
    "18 U.S.C. § 1428",
    "18 U.S.C. § 1429",
    "18 U.S.C. § 1542",
    "18 U.S.C. § 1546",
    "18 U.S.C. § 758",
    "18 U.S.C. § 911",
    "8 U.S.C. § 1101",
    "8 U.S.C. § 1154",
    "8 U.S.C. § 1160",
    "8 U.S.C. § 1182",
    "8 U.S.C. § 1185",
    "8 U.S.C. § 1251",
    "8 U.S.C. § 1252",
    "8 U.S.C. § 1253(a)",
    "8 U.S.C. § 1253(b)",
    "8 U.S.C. § 1255",
    "8 U.S.C. § 1302",
    "8 U.S.C. § 1304",
    "8 U.S.C. § 1305",
    "8 U.S.C. § 1306(a)",
    "8 U.S.C. § 1306(b)",
    "8 U.S.C. § 1306(c)",
    "8 U.S.C. § 1306(d)",
    "8 U.S.C. § 1321",
    "8 U.S.C. § 1322",
    "8 U.S.C. § 1323",
    "8 U.S.C. § 1324(a)(1)(A)(i)",
    "8 U.S.C. § 1324(a)(1)(A)(ii)",
    "8 U.S.C. § 1324(a)(1)(A)(iii)",
    "8 U.S.C. § 1324(a)(1)(A)(iv)",
    "8 U.S.C. § 1324(a)(2)",
    "8 U.S.C. § 1324(a)(3)",
    "8 U.S.C. § 1325(a)",
    "8 U.S.C. § 1325(c)",
    "8 U.S.C. § 1326",
    "8 U.S.C. § 1327",
    "8 U.S.C. § 1328",
    "8 U.S.C. § 1357",
    "8 U.S.C. § 1425",
    "8 U.S.C. § 1440(c)",
    "8 U.S.C. § 1451(a)",
    "8 U.S.C. § 1451(c)",
)


def normalize_citation(raw: Column | str) -> Column:
    """Normalise a raw citation such as ``08:1324a2`` to ``8 U.S.C. § 1324(a)(2)``.

    * title: the leading digits, leading zeros removed ('' when all zeros);
      no title when the text does not start with a digit;
    * section: the run of letters, digits and parentheses right after the
      first colon and optional spaces, leading zeros removed.  A section with
      a parenthesis is kept; otherwise its leading digits are kept and each
      later letter and each later digit run is wrapped in parentheses, and a
      section without leading digits is no section;
    * when either part is missing the raw text is returned unchanged.

    Letters are wrapped one by one, so ``1324a1Aii`` ends in ``(i)(i)``.
    """
    r = F.col(raw) if isinstance(raw, str) else raw
    title = F.when(r.rlike(r"^[0-9]"),
                   F.regexp_replace(F.regexp_extract(r, r"^([0-9]+)", 1), r"^0+", ""))
    head = r"^[^:]*:\s*"
    sec = F.regexp_replace(F.regexp_extract(r, head + r"([0-9A-Za-z()]+)", 1), r"^0+", "")
    lead = F.regexp_extract(sec, r"^([0-9]+)", 1)
    tail = F.regexp_replace(F.regexp_replace(sec, r"^[0-9]+", ""), r"([A-Za-z]|[0-9]+)", "($1)")
    section = (F.when(~r.rlike(head + r"[0-9A-Za-z()]"), F.lit(None).cast("string"))
               .when(sec.contains("("), sec)
               .when(lead != "", F.concat(lead, tail)))
    return F.when(title.isNotNull() & section.isNotNull(),
                  F.concat(title, F.lit(" U.S.C. § "), section)).otherwise(r)


def in_code_list(statute: Column | str, codes=IMMIGRATION_CODES) -> Column:
    """Exact, case-sensitive membership in the code list (NULL stays false)."""
    s = F.col(statute) if isinstance(statute, str) else statute
    return F.coalesce(s.isin(list(codes)), F.lit(False))
