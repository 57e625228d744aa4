import numpy as np

from docketry.llm import grid_join
from docketry.llm.code_search import nearest_embeddings, nearest_vectors
from docketry.llm.grid_join import vector_components
from docketry.session import cut_lineage

SCHEMA = "vec_id long, embedding array<float>, name string, copies int"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]


def made_up_vectors(seed, count=900, dims=16):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, dims)).astype(np.float32)
    for k in range(count // 3, count):  # near and exact copies, in chains
        x[k] = x[rng.integers(k)] + rng.choice([0, 0.05, 0.2]) * rng.normal(size=dims)
    return x


def rows_of(x):
    return [(k, v.tolist(), "x", 1) for k, v in enumerate(x)] + [(len(x) + k, v, None, None) for k, v in enumerate(ODD)]


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("docketry.llm.grid_join.BLOCK_ROWS", 100)
    monkeypatch.setattr("docketry.llm.grid_join.LEAF_ROWS", 16)
    x = made_up_vectors(1)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(len(x))
    while True:
        new = np.where(linked, component[None, :], len(x)).min(1)
        if (new == component).all():
            break
        component = new
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_components(spark.createDataFrame(rows_of(x), SCHEMA)).collect()}
    want = {k: (int(linked[k].sum()) - 1, int(component[k]), bool(component[k] == k)) for k in range(len(x))}
    assert got == want | {len(x) + k: (0, len(x) + k, True) for k in range(len(ODD))}


def test_tables_without_usable_vectors(spark):
    assert vector_components(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = spark.createDataFrame(rows_of([]), SCHEMA)
    assert {(r.n_links, r.kept) for r in vector_components(odd).collect()} == {(0, True)}
    assert nearest_vectors(odd, odd).count() == 0


def test_few_rows_return_all_candidates_with_ties_to_the_smaller_id(spark):
    x = np.array([[1, 0], [2, 0], [2, 0], [0, 1]], np.float32)
    table = spark.createDataFrame([(k, v.tolist(), "x", 1) for k, v in enumerate(x)], SCHEMA)
    got = [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 0.0)]


def test_recall_against_brute_force(spark, data_root):
    table = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet")).toPandas()
    x, ids = np.stack(table["embedding"]).astype(float), table["vec_id"].to_numpy()
    got = nearest_embeddings(spark, str(data_root / "sf0.1")).toPandas()
    hits = total = 0
    for query, rows in got.groupby("query_id"):
        scores = x @ x[ids == query][0]
        scores[ids == query] = -np.inf
        want = ids[np.lexsort((ids, -scores))[:20]]
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 21))
        hits, total = hits + len(set(want) & set(rows["vec_id"])), total + 20
    assert total == 20 * (ids % 20 == 0).sum()
    assert hits >= 0.95 * total


def test_equal_rows_rank_by_id(spark):
    """Each of 30 vectors comes 40 times: the nearest 20 are copies, in the order of their ids."""
    base = np.random.default_rng(8).normal(size=(30, 64)).astype(np.float32)
    table = spark.createDataFrame([(k, base[k * 7 % 30].tolist(), "x", 1) for k in range(1200)], SCHEMA)
    got = nearest_vectors(table, table.where("vec_id % 100 = 0")).toPandas().sort_values(["query_id", "rank"])
    x = base.astype(float)
    for query, rows in got.groupby("query_id"):
        scores = {k: round(float(x[k * 7 % 30] @ x[query * 7 % 30]), 9) for k in range(1200) if k != query}
        assert rows["vec_id"].tolist() == sorted(scores, key=lambda k: (-scores[k], k))[:20]


def test_blocks_are_joined_in_rounds_that_find_every_link(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "BLOCK_ROWS", 16)
    monkeypatch.setattr(grid_join, "LARGEST_BLOCK", 16)
    monkeypatch.setattr(grid_join, "ROUND_BYTES", 1)
    steps = []
    monkeypatch.setattr(grid_join, "cut_lineage", lambda df, name: steps.append(name) or cut_lineage(df, name))
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(50, 6)), 3, axis=0) + rng.normal(scale=0.1, size=(150, 6))
    points[140:] = points[:10]
    points = points.astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(points)], "vec_id long, embedding array<float>")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    expected = dict(enumerate(((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))
    assert {r.vec_id: r.n_links for r in grid_join.vector_components(table).collect()} == expected
    assert steps.count("vector-links") > 3
