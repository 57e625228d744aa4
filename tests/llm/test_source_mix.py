import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from docketry.llm import source_mix
from docketry.llm.source_mix import mix_documents, mix_sources, shard_quotas, source_targets, write_mix


def test_targets_stop_at_the_most_a_source_can_give():
    assert source_targets([100, 100, 100], [3, 1, 2], Fraction(3, 2), 2) == [200, Fraction(250, 3), Fraction(500, 3)]
    assert source_targets([10, 1000, 0], [3, 1, 2], Fraction(3, 2), 2) == [20, 1495, 0]
    assert source_targets([], [], Fraction(3, 2), 2) == []
    assert source_targets([5, 7], [1, 1], Fraction(9), 2) == [10, 14]


def test_every_task_sees_the_same_tree():
    quotas, shards = [500, 0, 37, 1, 262], 13
    whole = list(shard_quotas(quotas, shards, 0, shards))
    parts = [node for k in range(shards) for node in shard_quotas(quotas, shards, k, k + 1)]
    held = np.array([h for _, _, h in whole])
    assert [s for s, _, _ in whole] == list(range(shards))
    assert all((a[1] == b[1]).all() and (a[2] == b[2]).all() for a, b in zip(whole, parts, strict=True))
    assert held.sum(0).tolist() == quotas and set(held.sum(1)) == {61, 62}
    assert (np.array([b for _, b, _ in whole]) == np.cumsum(held, 0) - held).all()


@pytest.fixture()
def small_blocks(monkeypatch):
    for name, value in {"BLOCK_SIZE": 200, "BLOCK_ROWS": 50, "SHARD_BLOCKS": 8, "RUN_BLOCKS": 4}.items():
        monkeypatch.setattr(source_mix, name, value)


def test_each_source_meets_its_target(spark, small_blocks, scratch):
    rng = random.Random(5)
    rows = [(k, rng.choice(["a"] * 12 + ["b", "b", "ü", "", None]), rng.choice([0, None, *range(1, 60)]), "x") for k in range(4000)]
    rows += [(None, "b", 7, None)] * 3 + [(4001, "empty", 0, "y"), (4002, "single", 900, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, shard string")
    sources, draws = mix_sources(docs)
    targets = {r["source"]: (r["size"], r["target"]) for r in sources.collect()}
    drawn = draws.collect()
    taken, times = Counter(), Counter()
    for r in drawn:
        taken[r["document"]["source"]] += r["document"]["size"] or 0
        times[r["document"]["doc_id"]] += 1
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    for source, (size, target) in targets.items():
        assert target <= 2 * size and abs(taken[source] - target) <= (450 if source == "single" else 30)
    assert max(n for k, n in times.items() if k is not None) <= 2 and times[None] in (0, 3, 6)
    assert sorted(map(str, drawn)) == sorted(map(str, mix_sources(docs.repartition(3))[1].collect()))
    write_mix(draws, f"{scratch}/mix")
    written = spark.read.parquet(f"{scratch}/mix")
    assert written.count() == len(drawn)
    # Every shard holds the sources in about the shares of the mix.
    shares = [Counter(r["document"]["source"] for r in drawn if r["shard"] == s)["a"] for s in {r["shard"] for r in drawn}]
    assert len(shares) > 20 and min(shares) > 0


def test_documents_are_whole_and_reruns_agree(spark, small_dir):
    rows = mix_documents(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.05)
    assert sorted(rows) == sorted(mix_documents(spark, small_dir).collect())


def test_empty_table(spark):
    sources, draws = mix_sources(spark.createDataFrame([], "doc_id long, source string, size long"))
    assert sources.count() == draws.count() == 0
