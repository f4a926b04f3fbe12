"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from ratehop.llm.near_duplicates import chance_agreements, near_duplicate_groups
from ratehop.operators.components import connected_components
from tests.llm.conftest import ODD_TEXTS


def shingle_set(text):
    words = [w.lower() for w in (text or "").split()]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def test_groups_equal_all_pairs(documents, prose):
    """A base text with edited copies around the threshold, exact copies and odd texts."""
    own = random.Random(5)
    texts = list(ODD_TEXTS)
    for seed in range(6):
        base = prose(seed, 60 + 40 * seed).split()
        texts += [" ".join(base)] * 2
        for _ in range(25):
            copy = list(base)
            for _ in range(own.randint(1, 2 + seed)):
                copy[own.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if own.random() < 0.2 else " ".join(copy))
    got = sorted(tuple(r) for r in near_duplicate_groups(documents(texts)).collect())
    assert got == expected_groups(texts)


def test_repeated_rows_and_empty_table(documents):
    docs = documents(["one two three four five six", "one two three four five six", None])
    got = near_duplicate_groups(docs.union(docs)).collect()
    assert sorted(tuple(r) for r in got) == [(0, 2, 0, True), (1, 2, 0, False), (2, 0, 2, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_chance_agreements_match_a_simulation():
    from ratehop.llm.near_duplicates import BUCKETS, VALUE_BITS, registers

    own = np.random.default_rng(3)

    def sketch(n):
        hashes = np.sort(own.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        buckets, first = np.unique(hashes >> np.uint64(VALUE_BITS), return_index=True)
        out = np.zeros(BUCKETS, np.uint16)
        out[buckets.astype(int)] = registers(hashes[first] & np.uint64((1 << VALUE_BITS) - 1))
        return out

    met = []
    for _ in range(400):
        a, b = sketch(3000), sketch(3000)
        met.append(((a == b) & (a > 0)).sum())
    expected = chance_agreements(np.array([3000.0]), np.array([3000.0]))[0]
    assert abs(np.mean(met) - expected) < 0.3 * expected + 0.02


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 130)}, 7: 7, 2: 2, 3: 2}
