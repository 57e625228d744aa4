"""Log-probabilities of whole texts under an interpolated n-gram model of the corpus.

The model mixes the maximum-likelihood estimates of a word after its predecessor, of the word
alone and of any word at all.  How much each counts depends on how often the predecessor was
seen, and these weights are learned by expectation-maximisation over a held-out tenth of the
training texts, with deleted counts: each token is predicted from the counts of all others.

Documents are dealt into blocks.  A block names each of its distinct words and word pairs once,
to the shelf that its hash belongs to; the shelf adds up what all blocks have seen and answers
each block with the totals.  So a very common word costs one entry per block, and no table of
counts is ever held in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.quality import held_out
from docketry.llm.word_arrays import mix, text_chunks, word_hashes
from docketry.session import cut_lineage

HELD_OUT_OF = 10
BLOCK_CHARACTERS = 12_000_000
TUNING_OUT_OF = 10
CONTEXT_CLASSES = 16
ROUNDS = 50
END = mix(np.array([1], np.uint64))[0]
START = mix(np.array([2], np.uint64))[0]
ASKED = "block int, shelf int, words binary, word_counts binary, pairs binary, pair_counts binary"


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text included, and each text's number of tokens."""
    hashes, counts = [], []
    for _, data, offsets in text_chunks(texts):
        words, first = word_hashes(data, offsets)
        hashes.append(np.insert(words, first[1:], END))
        counts.append(np.diff(first) + 1)
    return np.concatenate([*hashes, np.empty(0, np.uint64)]), np.concatenate([*counts, np.empty(0, np.int64)])


def pairs_of(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it."""
    before = np.roll(tokens, 1)
    before[(np.cumsum(counts) - counts)[counts > 0]] = START
    return mix(before * np.uint64(3) + tokens)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _shelf(keys: np.ndarray, shelves: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)).astype(np.int64)


def _texts(rows: pa.Table) -> pa.Array:
    return pa.concat_arrays(rows.column("text").cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])


def _ask(shelves: int):
    """Each block's distinct words and pairs with their counts in training texts, by shelf."""

    def run(rows: pa.Table) -> pa.Table:
        tokens, counts = tokens_of(_texts(rows))
        learned = np.repeat(~rows.column("held_out").to_numpy(), counts).astype(np.int64)
        words, word_counts = _summed(tokens, learned)
        pairs, pair_counts = _summed(pairs_of(tokens, counts), learned)
        cuts = [np.searchsorted(_shelf(keys, shelves), np.arange(shelves + 1)) for keys in (words, pairs)]
        out = []
        for shelf in range(shelves):
            (a, b), (c, d) = ((cut[shelf], cut[shelf + 1]) for cut in cuts)
            out.append((rows.column("block")[0].as_py(), shelf, words[a:b].tobytes(), word_counts[a:b].astype(np.int32).tobytes(),
                        pairs[c:d].tobytes(), pair_counts[c:d].astype(np.int32).tobytes()))
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                        ["block", "shelf", "words", "word_counts", "pairs", "pair_counts"])

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Totals over all blocks, in each block's own order, and the shelf's share of the sizes N and V."""
    totals, sizes = [], (0, 0)
    for name in ("word", "pair"):
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in asked.column(f"{name}s")]
        counts = [np.frombuffer(x.as_py(), np.int32) for x in asked.column(f"{name}_counts")]
        known, total = _summed(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
        totals.append([total[np.searchsorted(known, k)].tobytes() for k in keys])
        if name == "word":
            sizes = int(total.sum()), int((total > 0).sum())
    share = [sizes, *[(0, 0)] * (len(asked) - 1)]
    return pa.table([asked.column("block"), asked.column("shelf"), *[pa.array(t, pa.binary()) for t in totals],
                     pa.array([s[0] for s in share], pa.int64()), pa.array([s[1] for s in share], pa.int64())],
                    ["block", "shelf", "word_totals", "pair_totals", "tokens", "distinct"])


class Model:
    """Sizes of the training texts and the weights of the three estimates by class of predecessor."""

    def __init__(self, tokens: int, distinct: int):
        self.tokens, self.distinct = tokens, distinct
        self.weights = np.full((CONTEXT_CLASSES, 3), 1 / 3)

    def estimates(self, word: np.ndarray, pair: np.ndarray, before: np.ndarray, deleted: int = 0) -> np.ndarray:
        """Three estimates per token from its count, its pair's and its predecessor's, less ``deleted``."""
        after = np.maximum(pair - deleted, 0) / np.maximum(before - deleted, 1)
        alone = np.maximum(word - deleted, 0) / max(self.tokens - deleted, 1)
        return np.column_stack([after, alone, np.full(len(word), 1 / (self.distinct + 1))])

    def learn(self, seen: pd.DataFrame) -> None:
        """Expectation-maximisation over (context class, estimates, number of tokens) rows."""
        values, number = seen[["after", "alone"]].to_numpy(), seen["n"].to_numpy()
        values = np.column_stack([values, np.full(len(values), 1 / (self.distinct + 1))])
        for _ in range(ROUNDS):
            share = self.weights[seen["context"]] * values
            share *= (number / share.sum(1))[:, None]
            totals = np.column_stack([np.bincount(seen["context"], share[:, k], CONTEXT_CLASSES) for k in range(3)]) + 1e-3
            self.weights = totals / totals.sum(1, keepdims=True)


def _looked_up(rows: pa.Table, answers: pa.Table, start_count: int) -> tuple:
    """Counts of each token, of its pair and of its predecessor, for the texts of a block.

    The answers are in the order of the block's distinct words, so ``rows`` has to be the whole block.
    """
    tokens, counts = tokens_of(_texts(rows))
    answers = answers.sort_by("shelf")
    out = []
    for keys, name in ((tokens, "word_totals"), (pairs_of(tokens, counts), "pair_totals")):
        total = np.frombuffer(b"".join(answers.column(name).to_pylist()), np.int64)
        out.append(total[np.unique(keys, return_inverse=True)[1]])
    before = np.roll(out[0], 1)
    before[np.cumsum(counts) - counts] = start_count
    return counts, out[0], out[1], before


def _context(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), CONTEXT_CLASSES - 1)


def score_corpus(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 held: str | None = None) -> DataFrame:
    """Score every whole text by a model of the texts that are not held out.

    Words are lower-cased (A-Z) runs of bytes between white space; each text ends with a token
    of its own, also an empty or NULL one.  ``held`` names a boolean column; without it, a tenth
    is held out by hashed id.  Returns one row per text: id, held_out, n_tokens, n_known (tokens
    that the training texts have), train_tokens, base_score (add-0.1 smoothed single words) and
    score, both the sum of log10 probabilities.
    """
    marked = F.coalesce(F.col(held), F.lit(False)) if held else held_out(F.col(id_column), HELD_OUT_OF)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
                        marked.alias("held_out"))
    rows, characters, learned = texts.agg(F.count("*"), F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    names = [id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    blocks = max(1, -(-(characters or 0) // BLOCK_CHARACTERS))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int"))
    asked = texts.groupBy("block").applyInArrow(_ask(blocks), ASKED)
    answers = cut_lineage(asked.groupBy("shelf").applyInArrow(
        _answer, "block int, shelf int, word_totals binary, pair_totals binary, tokens long, distinct long"), "ngram-totals")
    tokens, distinct = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    model, answers = Model(tokens, distinct), answers.drop("tokens", "distinct")

    def summarise(mine: pa.Table, totals: pa.Table) -> pa.Table:
        """Deleted estimates of the tuning texts' tokens, on a grid about 7 % wide."""
        counts, *seen = _looked_up(mine, totals, learned)
        tuning = np.repeat(mine.column("tuning").to_numpy(), counts)
        word, pair, before = (x[tuning] for x in seen)
        values = model.estimates(word, pair, before, 1)[:, :2]
        grid = np.where(values > 0, np.round(np.log2(np.maximum(values, 1e-30)) * 10), -10_000).astype(np.int64)
        cells, n = np.unique((_context(before - 1) * 20_000 + grid[:, 0] + 10_000) * 20_000 + grid[:, 1] + 10_000, return_counts=True)
        return pa.table([pa.array(cells), pa.array(n)], ["cell", "n"])

    def score(mine: pa.Table, totals: pa.Table) -> pa.Table:
        counts, word, pair, before = _looked_up(mine, totals, learned)
        mixed = (model.estimates(word, pair, before) * model.weights[_context(before)]).sum(1)
        base = np.log10((word + 0.1) / (tokens + 0.1 * (distinct + 1)))
        starts = np.cumsum(counts) - counts
        known, base, mixed = (np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, np.log10(mixed)))
        return pa.table([mine.column("id"), mine.column("held_out"), pa.array(counts), pa.array(known),
                         pa.array(np.full(len(counts), tokens)), pa.array(base), pa.array(mixed)], names)

    if learned:
        tuning = texts.withColumn("tuning", ~F.col("held_out") & (F.pmod(F.xxhash64("id"), F.lit(TUNING_OUT_OF)) == 0))
        cells = (tuning.groupBy("block").cogroup(answers.groupBy("block"))
                 .applyInArrow(summarise, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
        cell = cells["cell"].to_numpy()
        parts = {"after": cell // 20_000 % 20_000 - 10_000, "alone": cell % 20_000 - 10_000}
        model.learn(pd.DataFrame({"context": cell // 400_000_000, "n": cells["n"]} |
                                 {k: np.where(v > -10_000, 2.0 ** (v / 10), 0) for k, v in parts.items()}))
    schema = f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, " \
             "train_tokens long, base_score double, score double"
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of the ``documents`` table."""
    return score_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"))
