"""Mined negatives against all scores, on invented vectors with ties, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from layercake.llm import negatives
from layercake.llm.negatives import Best, Rows, _clusters, hard_negatives, walk


def made_up_rows(n: int = 700) -> list[tuple]:
    rng = np.random.default_rng(6)
    centres = rng.integers(-60, 60, (12, 16))
    vectors = centres[rng.integers(0, 12, n)] + rng.integers(-25, 25, (n, 16))
    vectors[100:300] = vectors[5]  # many copies: ties everywhere
    vectors[310], vectors[40] = 0, 0
    return [(i, int(rng.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]


def by_hand(rows: list[tuple]) -> set[tuple]:
    ids, labels, x = (np.array(c) for c in zip(*rows, strict=True))
    order, want = np.argsort(ids), set()
    ids, labels, x = ids[order], labels[order], x[order]
    for a in np.flatnonzero(ids % 20 == 0):
        s = x @ x[a]
        best = np.argsort(-s, kind="stable")
        for p in [i for i in best if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in best if labels[i] != labels[a] and 80 * s[p] <= 100 * s[i] <= 100 * s[p]][:5]
            want |= {(int(ids[a]), int(ids[p]), r + 1, int(ids[i]), int(s[p]), int(s[i])) for r, i in enumerate(near)}
    return want


@pytest.mark.parametrize("small", [False, True])
def test_hard_negatives(spark, monkeypatch, small):
    if small:  # several groups of anchors, clusters and blocks
        for name, value in {"GROUP_BYTES": 2000, "CLUSTER_ANCHORS": 3, "LIST_BYTES": 0}.items():
            monkeypatch.setattr(negatives, name, value)
    rows = made_up_rows()
    odd = [rows[3], (None, 1, rows[0][2]), (720, None, rows[0][2]), (740, 1, None), (760, 1, [1, None]), (780, 1, []), (800, 1, [5])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, label int, vector array<long>, score string").repartition(3)
    got = [tuple(r) for r in hard_negatives(table, F.col("id") % 20 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(rows)
    assert hard_negatives(table.limit(0), F.col("id") % 20 == 0).count() == 0


def test_a_walk_ends_early_where_directions_differ():
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((20, 8)) * 100
    x = (centres[rng.integers(0, 20, 20_000)] + rng.standard_normal((20_000, 8)) * 5).astype(np.int64)
    frame = pd.DataFrame({"id": range(0, 20_000, 100), "label": 0, "vector": list(x[::100])})
    frame["low"], frame["high"] = [[negatives.LOWEST + 1]] * 200, [[negatives.HIGHEST]] * 200
    rows = Rows(np.arange(20_000), np.zeros(20_000, np.int64), x)
    scored = sum(walk(c, Best.none(len(c.owner), 5), rows, same_label=True) for c in _clusters(frame))
    assert scored < 200 * 20_000 / 2
