"""Byte-level BPE encoding and decoding with a transducer compiled from the merge ranks.

A token sequence is what the merges would make of a text exactly when every two neighbours
are what the merges would make of their own bytes.  So a text can be read once, byte by
byte.  A live reading is a finished token and the trie node of the next, unfinished one; a
token may end a reading only if the two are such neighbours.  All live readings together are
a state, and a transition puts out the last token of the text read so far.  States and
transitions are made when first needed and kept.  Tokens are emitted when all live readings
agree on them, at the latest at the end of a piece.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
KEPT_PIECES = 1_000_000
KEPT_STATES = 300_000
LOOKAHEAD = 4096


class Transducer:
    """Turns the bytes of one piece of text into token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {number: token for token, number in ranks.items()}
        self.start = max(self.bytes_of) + 1  # stands for the token before a piece
        self.bytes_of[self.start] = b""
        self.longest = max(map(len, ranks))
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        for token, number in ranks.items():
            node = 0
            for byte in token:
                node = self.child.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = number
        self.neighbours: dict[tuple[int, int], bool] = {}
        self._clear()

    def _clear(self) -> None:
        self.states = [((self.start, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """What the merges make of a short text, lowest rank first and leftmost among equals."""
        ranks, parts = self.ranks, [text[k:k + 1] for k in range(len(text))]
        while len(parts) > 1:
            found = [ranks.get(a + b, self.start) for a, b in zip(parts, parts[1:], strict=False)]
            rank = min(found)
            if rank == self.start:
                break
            k = found.index(rank)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _may_follow(self, before: int, token: int) -> bool:
        if len(self.neighbours) > 10 * KEPT_STATES:
            self.neighbours.clear()
        pair = [part for part in (self.bytes_of[before], self.bytes_of[token]) if part]
        known = self.neighbours[before, token] = self.merged(b"".join(pair)) == pair
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and the last token of the text up to here."""
        live, last = [], -1
        for before, node in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is not None:
                live.append((before, node))
                token = self.token_at[node]
                if token >= 0 and last < 0:
                    known = self.neighbours.get((before, token))
                    if known or known is None and self._may_follow(before, token):
                        last = token
        live.append((last, 0))
        live = tuple(live)
        number = self.numbers.get(live)
        if number is None:
            number = self.numbers[live] = len(self.states)
            self.states.append(live)
        self.moves[state << 8 | byte] = number, last
        return number, last

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of a piece; one that is itself a token is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > KEPT_STATES:
            self._clear()
        state, ids, lasts, moves = 0, [], [], self.moves
        for byte in piece:
            state, last = moves.get(state << 8 | byte) or self._move(state, byte)
            lasts.append(last)
            if len(lasts) >= LOOKAHEAD:
                agreed = self._agreed(lasts)
                ids += agreed
                del lasts[:sum(len(self.bytes_of[t]) for t in agreed)]
        return ids + self._back(lasts, len(lasts))

    def _back(self, lasts: list[int], end: int) -> list[int]:
        """Tokens of the first ``end`` bytes, read from the last one back."""
        ids = []
        while end > 0:
            ids.append(lasts[end - 1])
            end -= len(self.bytes_of[ids[-1]])
        return ids[::-1]

    def _agreed(self, lasts: list[int]) -> list[int]:
        """Tokens that every live reading begins with, whatever follows."""
        return os.path.commonprefix([self._back(lasts, end) for end in range(len(lasts) - self.longest, len(lasts) + 1)])


class Tokenizer:
    """Encodes whole texts piece by piece and decodes streams of ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer, self.split = Transducer(ranks), regex.compile(pattern)
        self.tokens = {number: token for token, number in ranks.items()}
        self.names = {number: str(number) for number in self.tokens}
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        pieces, found = self.pieces, self.split.findall(text)
        try:
            return np.frombuffer(b"".join(map(pieces.__getitem__, found)), np.int32)
        except KeyError:
            pass
        packed = []
        for piece in found:
            ids = pieces.get(piece)
            if ids is None:
                if len(pieces) >= KEPT_PIECES:
                    pieces.clear()
                ids = pieces[piece] = np.array(self.transducer.encode(piece.encode()), np.int32).tobytes()
            packed.append(ids)
        return np.frombuffer(b"".join(packed), np.int32)

    def decode(self, chunks: Iterable[list[int]]) -> Iterator[str]:
        """Decode ids as they come; a character split between tokens is held back until it is whole."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids)))
        yield decoder.decode(b"", True)


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file of "base64-token rank" lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer(read_ranks(SparkFiles.get(name)))


def share_file(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name to ask for it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encoded(text: Column, name: str) -> Column:
    """Token ids of a text column; NULL counts as the empty text, which has none."""

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(name)
        ids = [tokenizer.encode(text.as_py() or "") for text in texts]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(text)


def decoded(ids: Column, name: str) -> Column:
    """Text of a column of token ids."""

    @F.arrow_udf(StringType())
    def decode(rows: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(name)
        return pa.array(["".join(tokenizer.decode([row.as_py() or []])) for row in rows], pa.string())

    return decode(ids)


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of every whole text; all other columns stay as they are."""
    name = share_file(docs.sparkSession, ranks_path)
    return docs.withColumn(ids_column, encoded(F.col(text_column).cast("string"), name))


def decode_ids(rows: DataFrame, ranks_path: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Add the text that the token ids stand for."""
    return rows.withColumn(text_column, decoded(F.col(ids_column), share_file(rows.sparkSession, ranks_path)))


DIGEST = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def round_trip_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: its number of tokens and the SHA-256 of its ids and of what they decode to."""
    name = share_file(docs.sparkSession, ranks_path)

    @F.arrow_udf(DIGEST)
    def digest(rows: pa.Array) -> pa.Array:
        tokenizer, out = _tokenizer(name), []
        values, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
        for start, end in zip(ends, ends[1:], strict=False):
            ids, text = values[start:end].tolist(), hashlib.sha256()
            for part in tokenizer.decode(ids[k:k + 8192] for k in range(0, len(ids), 8192)):
                text.update(part.encode())
            out.append((len(ids), hashlib.sha256(" ".join(map(tokenizer.names.__getitem__, ids)).encode()).hexdigest(), text.hexdigest()))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
                                          if out else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())], DIGEST.names)

    return (docs.select(id_column, digest(encoded(F.col(text_column).cast("string"), name)).alias("_digest"))
            .select(id_column, "_digest.*"))


def tokenize_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return round_trip_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
