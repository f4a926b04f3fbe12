"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratehop.llm import hard_negatives as module
from ratehop.llm.hard_negatives import hard_negatives, hilbert_index

SCHEMA = "vec_id bigint, embedding array<float>, label int, low string"


def plain_negatives(rows, is_anchor):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows}
    expected = set()
    for a in filter(is_anchor, whole):
        score = {i: sum(x * y for x, y in zip(whole[a][1], v)) for i, (_, v) in whole.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if whole[i][0] == whole[a][0]][:5]:
            inside = [i for i in best if whole[i][0] != whole[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(inside[:3], 1)}
    return expected


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_search_equals_comparing_everything(spark, monkeypatch, spread):
    for name, size in {"BLOCK_ROWS": 16, "GROUP_ANCHORS": 8, "CHUNK_BLOCKS": 5}.items():
        monkeypatch.setattr(module, name, size)
    own = np.random.default_rng(2)
    centres = own.normal(size=(6, 12))
    vectors = [(centres[own.integers(6)] + spread * own.normal(size=12)).astype(np.float32) for _ in range(600)]
    vectors[40:60] = [vectors[40]] * 20
    rows = [(i * 3, v.tolist(), int(own.integers(4)), "x") for i, v in enumerate(vectors)]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = [(1, [1.0, 1.0], 0, ""), (2, [1.0, 0.5], 0, ""), (3, [1.0], 1, ""), (4, [0.5, 0.5], 1, ""), (5, [], 1, "")]
    odd = [(2, [1.0, 0.5], 0, ""), (6, None, 0, ""), (7, [1.0, None], 0, ""), (8, [1.0, float("nan")], 1, ""), (9, [0.9], None, "")]
    frame = spark.createDataFrame([*rows, *odd, (None, [1.0], 1, ""), (10, [float("-inf")], 1, "")], SCHEMA)
    got = {tuple(r) for r in hard_negatives(frame, F.col("vec_id") == 1).collect()}
    assert got == {(1, 2, 1, 3, 98304, 65536), (1, 2, 2, 4, 98304, 65536)}
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="not be exact"):
        hard_negatives(spark.createDataFrame([(1, [1e9], 0, "")], SCHEMA), F.lit(True))


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()
