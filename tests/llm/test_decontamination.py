"""Benchmark passages in documents, whole and reordered."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ratehop.llm.decontamination import benchmark_overlaps, remove_contaminated, tile
from tests.llm.conftest import ODD_TEXTS


def test_whole_and_reordered_items_are_found(spark, documents, prose):
    items = [prose(seed, 40, sentence=10) for seed in range(4)]
    parts = items[1].split(". ")
    shuffled = ". ".join([parts[2], prose(60, 30), parts[0], parts[3], parts[1]])
    texts = [
        f"{prose(10, 100)} {items[0].upper()} {prose(11, 50)}",
        shuffled,
        f"{prose(12, 80)} {' '.join(items[2].split()[:12])}",  # less than half of an item
        prose(13, 200),
        *ODD_TEXTS,
    ]
    benchmark = spark.createDataFrame(
        [*enumerate(items), (0, items[0]), (8, "word"), (9, None), (None, items[3])], "item_id bigint, text string"
    )
    for block_bytes in (1 << 20, 200):
        found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(documents(texts), benchmark, 0.5, block_bytes).collect()}
        assert set(found) == {(0, 0), (1, 1)}
        assert (found[0, 0].coverage, found[0, 0].n_tiles, found[0, 0].longest_tile) == (1.0, 1, 40)
        assert found[1, 1].coverage > 0.9 and found[1, 1].n_tiles >= 3
    left = remove_contaminated(documents(texts), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == list(range(2, len(texts)))
    assert benchmark_overlaps(documents(texts), benchmark.limit(0)).count() == 0
    assert benchmark_overlaps(documents(texts).limit(0), benchmark).count() == 0


def plain_tiling(doc, item, seed):
    """Greedy string tiling by looking at every pair of positions in each round."""
    used_doc, used_item, tiles = set(), set(), []
    while True:
        best = None
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n]:
                    if i + n in used_doc or j + n in used_item:
                        break
                    n += 1
                if n >= seed and (best is None or (-n, i, j) < best):
                    best = (-n, i, j)
        if best is None:
            return tiles
        n, i, j = best
        tiles.append((i, j, -n))
        used_doc |= set(range(i, i - n))
        used_item |= set(range(j, j - n))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=24), st.lists(st.integers(0, 2), min_size=1, max_size=14))
def test_tiling_equals_the_plain_method(doc, item):
    pairs = [(i, j) for i in range(len(doc) - 2) for j in range(len(item) - 2) if doc[i : i + 3] == item[j : j + 3]]
    if pairs:
        at = np.array(pairs)
        assert tile(at[:, 0], at[:, 1], len(item), 3) == plain_tiling(doc, item, 3)
