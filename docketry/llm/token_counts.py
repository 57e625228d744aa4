"""Number of unigram tokens of whole texts, without making the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at a position, and a Viterbi
pass keeps the best score and its number of pieces.  As in a unigram tokenizer, the earliest
start wins among equal scores, and an unknown character costs ten more than the worst piece
and counts as its bytes.

The default vocabulary file is a byte-pair model, of which only the pieces and their scores are
used.  So the counts are not those of the file's own tokenizer, which merges pairs: they were 14 %
higher in total on 200 documents.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docketry.llm.byte_pairs import share_file

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KEPT_WORDS = 1_000_000


class PieceCounter(dict):
    """Counts pieces of texts; as a dictionary, it keeps the counts of words that it has seen."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        model, numbers = self.model, range(self.model.get_piece_size())
        self.pieces = ahocorasick.Automaton()
        scores = []
        for k in numbers:
            if not (model.is_unknown(k) or model.is_control(k) or model.is_byte(k) or model.is_unused(k)):
                piece, score = model.id_to_piece(k), model.get_score(k)
                self.pieces.add_word(piece, (len(piece), score))
                scores.append(score)
        self.letters = {piece for piece in self.pieces if len(piece) == 1}
        self.pieces.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY
        self.by_bytes = any(map(model.is_byte, numbers))
        whole = any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)  # then pieces may span words
        self.words = re.compile(".+" if whole else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.S)

    def __missing__(self, word: str) -> int:
        size = len(word)
        best, counts, unknown = [-math.inf] * (size + 1), [0] * (size + 1), {}
        best[0], done = 0.0, 0
        odd = [k for k, letter in enumerate(word) if letter not in self.letters]
        for last, (length, score) in [*self.pieces.iter(word), (size, (0, 0.0))]:
            while done < len(odd) and odd[done] < last:  # characters that are no piece themselves
                k, done = odd[done], done + 1
                if best[k] + self.unknown > best[k + 1]:
                    best[k + 1], unknown[k + 1] = best[k] + self.unknown, True
                    counts[k + 1] = counts[k] + (len(word[k].encode()) if self.by_bytes else k not in unknown)
            if length:
                start = last + 1 - length
                score += best[start]
                if score > best[last + 1]:
                    best[last + 1], counts[last + 1] = score, counts[start] + 1
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[word] = counts[size]
        return counts[size]

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, self.words.findall(self.model.normalize(text))))


@lru_cache(maxsize=2)
def _counter(name: str) -> PieceCounter:
    return PieceCounter(SparkFiles.get(name))


def token_count(text: Column, name: str) -> Column:
    @F.arrow_udf(LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(name)
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, model_path: str, text_column: str = "text", count_column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; NULL and empty texts have none."""
    name = share_file(docs.sparkSession, model_path)
    return docs.withColumn(count_column, token_count(F.col(text_column).cast("string"), name))


def default_pieces() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), default_pieces()).drop("text")
