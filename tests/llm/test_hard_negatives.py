import math

import numpy as np
from pyspark.sql import functions as F

from docketry.llm import hard_negatives
from docketry.llm.hard_negatives import mine_hard_negatives

ODD = [None, [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]


def by_hand(rows, every):
    """All scores of all anchors, with whole numbers; rows are (id, label, vector)."""
    usable = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, other) for i, other, v in usable if i != anchor)
        for negated, positive, _ in [s for s in scored if s[2] == label][:5]:
            score = -negated
            fit = [(-s, i) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score][:10]
            out.update((anchor, positive, k, i, score, s) for k, (s, i) in enumerate(fit, 1))
    return out


def mined(spark, rows, every):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, id string")
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % every == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_all_scores(spark, monkeypatch):
    for name, value in {"STEP_ROWS": 20, "CLUSTER_ANCHORS": 6, "ANCHOR_VALUES": 160, "FIRST_PART": 4}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = []
    for k in range(900):  # clusters of near rows, among them many equal ones, some with a wrong label
        at = int(rng.integers(6))
        vector = centres[at] * rng.uniform(0.2, 2) + rng.choice([0, 0.3]) * rng.normal(size=8)
        rows.append((k, at if rng.random() < 0.8 else int(rng.integers(6)), vector.astype(np.float32).tolist()))
    rows += [(900 + k, 1, centres[0].tolist()) for k in range(300)] + [(1200, 1, [0.0] * 8), (1210, 2, []), (1220, 3, [1.0]), (1230, 99, [1.0] * 8)]
    rows += [(1240 + k, 1, v) for k, v in enumerate(ODD)] + [(1250, None, [1.0] * 8)]
    assert mined(spark, rows, 10) == by_hand(rows, 10)


def test_few_rows_and_none(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 2, [0.5, 1.0]), (3, 2, [0.95, 0.0]), (4, 2, [0.5, 0.0])]
    assert mined(spark, rows, 5) == {(0, 1, 1, 2, 65536, 32768), (0, 1, 2, 4, 65536, 32768)}
    assert mined(spark, rows[1:], 5) == mined(spark, [], 5) == mined(spark, [(0, 1, v) for v in ODD], 1) == set()
