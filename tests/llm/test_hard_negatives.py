"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from wellcast.llm import hard_negatives


def plain(rows: list[tuple], anchors: set[int], positives: int, negatives: int) -> set[tuple]:
    vectors = {i: (label, v) for i, label, v in rows if i is not None and label is not None and v and None not in v}
    result = set()
    for anchor in anchors & vectors.keys():
        label, own = vectors[anchor]
        scored = sorted((-int(np.dot(own, v)), i, other) for i, (other, v) in vectors.items() if i != anchor and len(v) == len(own))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [(i, -s) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            result |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(fitting[:negatives], 1)}
    return result


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 40, (4, 20))
    made = [(i, i % 4, (centres[i % 5 % 4] + draw.normal(0, 30, 20)).astype(int).tolist()) for i in range(400)]
    tied = [(400 + i, i % 2, [1] * 20) for i in range(40)]
    odd = [(500, 1, [0] * 20), (501, None, [1] * 20), (502, 1, None), (503, 1, []), (504, 1, [None] * 20), (505, 1, [3, 4]), (506, 2, [3, 3]), (507, 1, [5, 5]), (None, 1, [1] * 20)]
    return [*made, *tied, *odd, made[7]]


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (90, 20)])
def test_equals_scoring_every_pair(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", blocks[1])
    vectors = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "vec_id long, label int, vector array<long>, part string, mean double")
    found = hard_negatives.mine(vectors, vectors.filter("vec_id % 5 = 0"), 3, 4).collect()
    assert len(found) == len(set(found)) > 0
    assert {tuple(r) for r in found} == plain(rows, {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0}, 3, 4)


def test_bounds_hold():
    draw = np.random.default_rng(4)
    a, b = draw.integers(-300, 300, (2, 50, 64))
    for segments in hard_negatives.LEVELS:
        (means, deviations), (others, spreads) = hard_negatives.summaries(a, segments), hard_negatives.summaries(b, segments)
        middle, spread = 64 // segments * (means * others).sum(axis=1), (deviations * spreads).sum(axis=1)
        assert (np.abs((a * b).sum(axis=1) - middle) <= spread + 1e-6).all()
        fine = hard_negatives.coarser(*hard_negatives.summaries(a), 4, segments)
        assert np.allclose(fine[0], means) and np.allclose(fine[1], deviations)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(none, none).isEmpty()
