"""Hard negatives against a full search.  All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from sumario.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<double>, label int, rank string"


def _full_search(rows: list[tuple], every: int) -> set[tuple]:
    kept = {}
    for i, vector, label, _ in rows:
        if None not in (i, label, vector) and vector and None not in vector and np.isfinite(vector).all():
            row = (label, [int(np.floor(256 * x)) for x in vector])
            kept[i] = min(kept.get(i, row), row)
    out = set()
    for anchor, (label, query) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), i) for i, (_, vector) in kept.items() if i != anchor)
        for score, positive in [(s, i) for s, i in scored if kept[i][0] == label][:5]:
            fit = [(s, i) for s, i in scored if kept[i][0] != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("block", [8192, 100])
def test_negatives_equal_a_full_search(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "_BLOCK_ROWS", block)
    rng = np.random.default_rng(block)
    centres = rng.standard_normal((6, 70))
    rows = [(i, (centres[i % 6] + rng.standard_normal(70) * 0.7).tolist(), int(i % 6 if i % 11 else rng.integers(6)), "clash")
            for i in range(600)]
    rows += [(600 + i, rows[i][1], (i + i // 5) % 6, None) for i in range(20)] + [rows[10], (20, rows[21][1], 0, None)]
    rows += [(700, None, 1, None), (710, [], 1, None), (720, [1.0, None], 1, None), (730, [float("nan")] * 70, 1, None),
             (740, [float("inf")] * 70, 1, None), (750, rows[0][1], None, None), (None, rows[0][1], 1, None),
             (760, [0.0] * 70, 1, None), (770, [1.0, 2.0], 2, None), (780, [1e7] * 70, 3, None)]
    got = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=10).collect()
    want = _full_search(rows, 10)
    assert len(want) > 500 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_bounds_hold_every_score_and_drop_most_vectors():
    rng = np.random.default_rng(4)
    vectors, turn = rng.integers(-200, 200, (2000, 100)).astype(float), mining.rotation(100)
    codes = mining.Codes(vectors, turn)
    for query in [*vectors[:20], vectors[0] * 0.9 + vectors[1] * 0.1, np.zeros(100), np.ones(100)]:
        low, high = codes.bounds(query, turn)
        assert ((low <= vectors @ query) & (vectors @ query <= high)).all()
    low, high = codes.bounds(vectors[5], turn)
    assert (high < low[5] * 1.5).any()


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), 50).count() == 0
