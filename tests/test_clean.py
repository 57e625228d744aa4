from itertools import product

from pyspark.sql import functions as F

from docketry.functions.clean import _SPACE_RUN, MISSING_TOKENS, WHITE_SPACE, normalize_missing, squish, trim_unicode


def test_quick_paths_clean_like_the_full_expressions(spark):
    parts = ["", " ", "\t", " ", "　", "\u0085", "a", "é", "NA", "n/a", ".", "*", "\x00", "\x7f", "a  b", "a b", "Null"]
    rows = [(a + b + c,) for a, b, c in product(parts, repeat=3)] + [(None,)]
    x = F.col("x")
    trimmed = F.btrim(x, F.lit(WHITE_SPACE))
    pairs = [(trim_unicode("x"), trimmed), (squish("x"), F.btrim(F.regexp_replace(x, _SPACE_RUN, " "), F.lit(" "))),
             (normalize_missing("x"), F.when(~F.lower(trimmed).isin(list(MISSING_TOKENS)), trimmed))]
    table = spark.createDataFrame(rows, "x string")
    assert table.where(~F.forall(F.array(*[a.eqNullSafe(b) for a, b in pairs]), lambda same: same)).collect() == []
