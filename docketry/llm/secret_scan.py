"""Credentials in texts, told from harmless numbers and names by a random forest.

A candidate is a run of at least eight letters, digits and ``+/_-`` with a digit among them,
anything that looks like an issued credential, and whatever is assigned to a credential word.
The forest looks at its length and mix of characters, how usual its letter transitions are,
how much of it the corpus's frequent words cover, and what stands before it.  It learns from
labelled findings.  Where nobody has labelled any, ``known_findings`` labels those whose form
or place leaves no doubt, and the forest decides about the rest.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.line_dedup import document_key
from docketry.llm.trees import Node, tree_value, trees_of
from docketry.session import cut_lineage

CONTEXT = 48
# The text before a place, as a group of its own.
BEFORE = rf"(?<=((?s:.){{{CONTEXT}}}|\A(?s:.){{0,{CONTEXT - 1}}}))"
# How issued credentials begin or look: cloud access keys, code-host, payment, chat and web tokens.
ISSUED_FORMS = r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{20,}|[sr]k_(?:live|test)_\w{10,}|xox[abprs]-[\w-]{10,}|AIza[\w-]{30,}|eyJ[\w-]{10,}"
ISSUED = f"^({ISSUED_FORMS})$"
# A name with a credential word, as in db_password, apiKey or token_v2.  Short words count only as a whole part of the
# name, so that neither Turkey nor author nor keyboard is one.
CREDENTIAL_NAME = (r"(?:(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|bearer|(?:api|access|auth|private|license)key)"
                   r"|(?:(?<![A-Za-z])(?i:pass|key|auth|login)|(?<=[a-z0-9])(?:Pass|Key|Auth|Login)))s?(?![a-z])[0-9]*(?:[_-]\w{1,20})?[\"']?")
SIGN = r"[ \t]{0,4}(?:=>|:=|[=:])[ \t]{0,4}"
ASSIGNED = CREDENTIAL_NAME + SIGN
# Each has two groups: the text before a candidate and the candidate.
CANDIDATES = (
    rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Za-z0-9+/_-]{{8}}){BEFORE}([A-Za-z0-9+/_-]{{8,}})",
    rf"(?<![A-Za-z0-9+/_-])(?={ISSUED_FORMS}){BEFORE}({ISSUED_FORMS})(?![A-Za-z0-9+/_-])",
    rf"{ASSIGNED}\"{BEFORE}([^\"\n]+)(?=\")",
    rf"{ASSIGNED}'{BEFORE}([^'\n]+)(?=')",
    rf"{ASSIGNED}(?![\"']){BEFORE}(\S*[^\s.,;)\"'])",
)
CREDENTIAL_WORDS = rf"{CREDENTIAL_NAME}(?:{SIGN}|[ \t]{{1,4}})[\"']?$"
NUMBER_WORDS = r"(?i)(card|phone|tel|fax|iban|account|order|invoice|isbn|id|no\.?|number|date)\W*$"
FEATURES = ("length", "digits", "upper", "runs", "distinct", "transitions", "covered", "path", "credential_word", "number_word", "assigned")
DICTIONARY_WORDS = 2000
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 5
SECRET_SCORE = 0.5
MASK = "[SECRET]"
SHORT = 8
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(document, id, value, start, before) of every candidate of every text, once for each text before it."""
    text = F.col(text_column).cast("string")

    def matches(pattern):
        before, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (1, 2))
        both = F.arrays_zip(before.alias("before"), value.alias("value"))
        return F.when(text.rlike(pattern), both).otherwise(F.array().cast("array<struct<before:string,value:string>>"))

    found = F.array_distinct(F.concat(*map(matches, CANDIDATES)))
    places = docs.select(document_key(F.col(id_column), text).alias("document"), F.col(id_column).alias("id"), text.alias("text"),
                         F.explode(found).alias("found")).select("document", "id", "text", "found.value", "found.before")
    start = F.instr("text", F.concat("before", "value")) + F.length("before")
    return places.select("document", "id", "value", start.alias("start"), "before")


def frequent_words(docs: DataFrame, text_column: str = "text", words: int = DICTIONARY_WORDS) -> dict[str, int]:
    """The corpus's most frequent words of 3 to 12 letters a-z, at most ``words`` of them, with their counts."""
    word = F.explode(F.split(F.lower(F.col(text_column).cast("string")), "[^a-z]+")).alias("word")
    counts = docs.select(word).where(F.length("word").between(3, 12)).groupBy("word").count()
    return {r.word: r["count"] for r in counts.orderBy(F.desc("count"), "word").limit(words).collect()}


def _transition_scores(words: dict[str, int]) -> list[float]:
    """Log-probability of a letter after another in frequent words; anything else is letter 0."""
    pairs = Counter()
    for word, n in words.items():
        for a, b in zip(word, word[1:], strict=False):
            pairs[LETTERS.index(a) + 1, LETTERS.index(b) + 1] += n
    totals = [sum(pairs[a, b] for b in range(27)) + 27 for a in range(27)]
    return [math.log((pairs[a, b] + 1) / totals[a]) for a in range(27) for b in range(27)]


def with_features(found: DataFrame, words: dict[str, int]) -> DataFrame:
    """Add ``FEATURES`` to candidates."""
    value, before, size = F.col("value"), F.col("before"), F.length("value")
    runs = reduce(lambda v, kind: F.regexp_replace(v, f"[{kind}]+", kind[0]), ("09", "0-9", "A-Z", "a-z"), value)
    scores, letters = F.array(*map(F.lit, _transition_scores(words))), F.lower(value)

    def number(k):
        return F.instr(F.lit(LETTERS), F.substring(letters, k, F.lit(1)))

    transitions = F.aggregate(F.slice(F.sequence(F.lit(1), size), 1, size - 1), F.lit(0.0),
                              lambda s, k: s + F.element_at(scores, number(k) * 27 + number(k + 1) + 1)) / F.greatest(size - 1, F.lit(1))
    known = F.filter(F.regexp_extract_all(letters, F.lit("[a-z]{3,}"), F.lit(0)), lambda w: F.array_contains(F.array(*map(F.lit, words or [""])), w))
    columns = {
        "length": size, "digits": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "upper": F.length(F.regexp_replace(value, "[^A-Z]", "")) / size, "runs": F.length(runs) / size,
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / size, "transitions": transitions,
        "covered": F.length(F.array_join(known, "")) / size, "path": before.rlike(r"[/.@#?&][\w=]*$"),
        "credential_word": before.rlike(CREDENTIAL_WORDS), "number_word": before.rlike(NUMBER_WORDS),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
    }
    return found.withColumns({name: columns[name].cast("double") for name in FEATURES})


def known_findings(found: DataFrame) -> DataFrame:
    """Label the candidates about which there is no doubt, and leave out all others.

    1: issued credentials, and values of some length that mix digits with other characters and
    are assigned to a credential word; 0: plain numbers, values that frequent words mostly
    cover, those of up to three characters, and whatever else is assigned to another word.
    """
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1) & (F.col("length") >= SHORT)
    sure = F.col("value").rlike(ISSUED) | ((F.col("credential_word") > 0) & (F.col("assigned") > 0) & mixed)
    other = (F.col("assigned") > 0) & (F.col("credential_word") == 0)
    plain = (F.col("digits") == 1) | (F.col("covered") > 0.6) | (F.col("length") < 4) | other
    return found.withColumn("label", F.when(sure, 1.0).when(plain, 0.0)).where("label IS NOT NULL")


@dataclass
class SecretForest:
    """Trees whose mean is the probability that a candidate is a credential."""

    trees: list[Node]

    def score(self) -> Column:
        features = [F.col(name) for name in FEATURES]
        return reduce(lambda a, b: a + b, [tree_value(tree, features) for tree in self.trees]) / len(self.trees)


def fit_forest(labelled: DataFrame, rows: int = TRAINING_ROWS) -> SecretForest:
    """Learn from candidates with ``FEATURES`` and a ``label`` of 0 or 1; at most ``rows``, by hash.

    Without labelled candidates every one counts as a credential, so none is missed.
    """
    some = labelled.select("label", *FEATURES, F.xxhash64("value", "document").alias("h")).orderBy("h").limit(rows)
    some = cut_lineage(some, "labelled-findings").coalesce(2)
    if some.isEmpty():
        return SecretForest([Node(value=1.0)])
    rows_in = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(some)
    return SecretForest(trees_of(RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, seed=3).fit(rows_in.select("label", "features"))))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every candidate of every text with its place, score and verdict.

    Returns (document, id, value, start, length, score, is_secret); a value that a text
    repeats is one row, with the place of its first occurrence as a candidate and the highest
    score of all.  ``labelled`` has the columns
    value, before, document and label.  NULL and empty texts have no candidates.
    """
    words = frequent_words(docs, text_column)
    found = cut_lineage(with_features(candidates(docs, id_column, text_column), words), "secret-candidates")
    forest = fit_forest(known_findings(found) if labelled is None else with_features(labelled, words))
    scored = found.withColumn("score", forest.score()).groupBy("document", "value").agg(
        F.min("id").alias("id"), F.min("start").alias("start"), F.max("score").alias("score"))
    return (scored
            .select("document", "id", "value", "start", F.length("value").alias("length"), "score", (F.col("score") >= SECRET_SCORE).alias("is_secret")))


def mask_secrets(docs: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put ``MASK`` in the place of every occurrence of each text's secrets; all else stays as it is.

    A secret of fewer than ``SHORT`` characters is left where it is only a part of a longer word.
    """
    text = F.col(text_column).cast("string")
    values = findings.where("is_secret").groupBy(F.col("document").alias("_document")).agg(F.collect_set("value").alias("_secrets"))
    longest_first = F.array_sort("_secrets", lambda a, b: F.length(b) - F.length(a))

    def mask(t, value):
        word = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), F.regexp_replace(value, r"([^\p{L}\p{N}])", r"\\$1"), F.lit(r"(?![\p{L}\p{N}])"))
        return F.when(F.length(value) < SHORT, F.regexp_replace(t, word, F.lit(MASK))).otherwise(F.replace(t, value, F.lit(MASK)))

    masked = F.aggregate(longest_first, text, mask)
    return (docs.withColumn("_document", document_key(F.col(id_column), text)).join(values, "_document", "left")
            .withColumn(text_column, F.when(F.col("_secrets").isNull(), text).otherwise(masked)).drop("_document", "_secrets"))


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings in the ``documents`` table, by place and without their values."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_secrets(docs).select(F.col("id").alias("doc_id"), "start", "length", "score", "is_secret")


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in every document."""
    masked = mask_secrets(docs, scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
