import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers

from docketry.llm import token_counts
from docketry.llm.byte_pairs import RANKS_FILE, SPLIT_PATTERN, Tokenizer, decode_ids, encode_texts, read_ranks, tokenize_documents
from docketry.llm.packing import bucket_widths, pack_batches
from docketry.llm.token_counts import PieceCounter, count_tokens, default_pieces

ODD = ["", " ", "\n\n  \t x", "don't they'll", "aaaaaaaaaaaaaaaaa" * 40, "éèê ñ 漢字かな🙂🙂‍♀️", "▁ a▁b", "x" * 3000, "1234567890 " * 50, "\x00\x7f"]


def made_up_texts(count=300):
    rng = random.Random(3)
    parts = ["the", "ing", "tion", "a", "e", "s", " ", "  ", "\n", "é", "ß", "字", "🙂", "'s", "12", "!!", "=", "Th", "ous"]
    return ODD + ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 60))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_ids_equal_the_reference_tokenizer(ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer(ranks)
    for text in made_up_texts(3000):
        ids = tokenizer.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(tokenizer.decode([[i] for i in ids])) == text


def test_every_document_round_trips(spark, small_dir, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    rows = tokenize_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_encoding_keeps_other_columns_and_null_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.createDataFrame([(1, None, 2), (None, "é a", None)], "ids_sha256 int, text string, n_tokens int")
    rows = decode_ids(encode_texts(docs, path), path, text_column="again").collect()
    assert [(r.ids_sha256, r.n_tokens, r.again) for r in rows] == [(1, 2, ""), (None, None, "é a")]
    assert encode_texts(docs.limit(0), path).count() == 0


def test_counts_equal_a_unigram_tokenizer_with_the_same_pieces():
    model = sentencepiece.SentencePieceProcessor(model_file=default_pieces())
    pieces = [(model.id_to_piece(k), model.get_score(k)) for k in range(model.get_piece_size())]
    library, counter = tokenizers.Tokenizer(tokenizers.models.Unigram(pieces, 0, True)), PieceCounter(default_pieces())
    for text in made_up_texts(2000):
        assert counter.count(text) == len(library.encode(model.normalize(text)).tokens), text


def test_counts_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "KEPT_WORDS", 2)
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "a b c d a")], "doc_id int, text string")
    assert [r.n_tokens for r in count_tokens(docs, default_pieces()).collect()] == [0, 0, 5]


def test_widths_leave_the_least_padding():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.unique(rng.integers(1, 60, 9))
        counts = rng.integers(1, 30, len(lengths))
        found = bucket_widths(lengths, counts, lengths * counts, 3)

        def padding(widths, lengths=lengths, counts=counts):
            return sum(n * (min(w for w in widths if w >= x) - x) for x, n in zip(lengths, counts, strict=True))

        some = [(*c, lengths[-1]) for k in range(3) for c in itertools.combinations(lengths[:-1], k)]
        assert padding(found) == min(map(padding, some)) and len(found) <= 3


def test_batches_hold_their_budget(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice([0, 1, 5, 80, 81, 700, 3000, None])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id int, n_tokens long")
    packed = pack_batches(docs, buckets=4, batch_tokens=1000).toPandas()
    assert sorted(packed["doc_id"]) == list(range(3000))
    assert (packed["n_tokens"].fillna(0) <= packed["width"]).all()
    for _, batch in packed.groupby(["bucket", "piece", "batch"]):
        assert len(batch) == 1 or len(batch) * batch["width"].iloc[0] <= 1000
        assert sorted(batch["place"]) == list(range(len(batch)))
    assert pack_batches(docs.limit(0)).count() == 0


def test_packing_keeps_columns_of_the_same_names(spark):
    docs = spark.createDataFrame([(k, 5 + k % 3, f"b{k}", -k) for k in range(20)], "doc_id int, n_tokens long, bucket string, place int")
    packed = pack_batches(docs, batch_tokens=28)
    assert {(r.doc_id, r.bucket, r.place) for r in packed.collect()} == {(k, f"b{k}", -k) for k in range(20)}
    assert max(packed.groupBy("packed_bucket", "piece", "batch").count().toPandas()["count"]) <= 28 // 5
    assert {"packed_bucket", "packed_place", "width", "batch"} < set(packed.columns)
