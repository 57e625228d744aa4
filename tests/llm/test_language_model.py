import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from docketry.llm import language_model
from docketry.llm.language_model import CONTEXT_CLASSES, TUNING_OUT_OF, Model, score_corpus


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_and_base_scores_match_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARACTERS", 500)
    texts = [None, "", " \n", "The cat sat", "the CAT ran", "a dog ran\tfar É", "é É x\x0bx", "word " * 3000] + [f"the cat {k % 7} sat {k}" for k in range(60)]
    held = [k % 5 == 2 for k in range(len(texts))]
    docs = spark.createDataFrame([(k, t, h, 1) for k, (t, h) in enumerate(zip(texts, held, strict=True))], "doc_id long, text string, kept_back boolean, score int")
    rows = {r.doc_id: r for r in score_corpus(docs, held="kept_back").collect()}
    counts = Counter(w for t, h in zip(texts, held, strict=True) if not h for w in words(t))
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        r, mine = rows[k], words(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[k], len(mine), sum(counts[w] > 0 for w in mine), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in mine)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_scores_match_a_model_tuned_on_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_CHARACTERS", 20_000)
    rng = random.Random(8)
    texts = []
    for _ in range(600):
        text = [rng.randrange(300)]
        while len(text) < 40:  # most words have a usual successor
            text.append((text[-1] * 7 + 1) % 300 if rng.random() < 0.7 else int(300 * rng.random() ** 3))
        texts.append(" ".join(f"w{k}" for k in text))
    docs = spark.createDataFrame([(k, t, False) for k, t in enumerate(texts)], "doc_id long, text string, held boolean")
    tuning = {r.doc_id for r in docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(TUNING_OUT_OF)) == 0).collect()}
    counts = Counter(w for t in texts for w in words(t))
    pairs = Counter(p for t in texts for p in zip(["start", *words(t)], words(t), strict=False))
    model = Model(sum(counts.values()), len(counts))

    def seen(text):
        mine = words(text)
        before = np.array([len(texts), *[counts[w] for w in mine[:-1]]])
        return np.array([counts[w] for w in mine]), np.array([pairs[p] for p in zip(["start", *mine], mine, strict=False)]), before

    def context(before):
        return np.minimum(np.log2(before + 1).astype(int), CONTEXT_CLASSES - 1)

    word, pair, before = (np.concatenate(x) for x in zip(*[seen(texts[k]) for k in sorted(tuning)], strict=True))
    values = model.estimates(word, pair, before, 1)
    model.learn(pd.DataFrame({"context": context(before - 1), "after": values[:, 0], "alone": values[:, 1], "n": 1}))
    for r in score_corpus(docs, held="held").collect():
        word, pair, before = seen(texts[r.doc_id])
        score = np.log10((model.estimates(word, pair, before) * model.weights[context(before)]).sum(1)).sum()
        assert math.isclose(r.score, score, rel_tol=0.003)


def test_the_model_predicts_unseen_texts_better_than_single_words(spark, data_root):
    rows = language_model.score_documents(spark, str(data_root / "sf0.1")).where("held_out").toPandas()
    assert rows["score"].sum() > 0.97 * rows["base_score"].sum()


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", True), (None, None, True)], "doc_id long, text string, held boolean")
    assert score_corpus(docs.limit(0)).count() == 0
    rows = score_corpus(docs, held="held").collect()
    assert sorted(r.n_tokens for r in rows) == [1, 3] and all(math.isfinite(r.score) and r.train_tokens == 0 for r in rows)
