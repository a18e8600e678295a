"""Groups of near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kerbside.llm.neardup import near_duplicates, sketch
from tests.llm.conftest import words


def _expected(texts, width):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(width, len(w))
        sets.append({tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {k: (len(s), label[k], label[k] == k) for k, s in enumerate(sets)}


@pytest.mark.parametrize("block_shingles", [4_000_000, 300])
def test_groups_equal_all_pairs(documents, block_shingles):
    pick = random.Random(1)
    texts = [None, "", "  \n", "One", "one", "two words", words(0, 3000)]
    for family in range(3):
        base = words(family + 1, 120).split()
        for _ in range(14):
            changed = list(base)
            for _ in range(pick.randint(0, 14)):
                changed[pick.randrange(len(changed))] = "new" + str(pick.random())
            texts.append(" ".join(changed))
    texts += [texts[-1], texts[-1].upper(), words(99, 40)]
    found = near_duplicates(documents(*texts).withColumnRenamed("source", "component"), width=2,
                            block_shingles=block_shingles).collect()
    assert {r.id: (r.n_shingles, r.component_id, r.kept) for r in found} == _expected(texts, 2)


def test_empty_table(documents):
    assert near_duplicates(documents("a").where("doc_id < 0")).collect() == []


def test_sketch_fills_and_estimates():
    one = np.arange(1, 2, dtype=np.uint64)
    assert (sketch(one, 160) < np.iinfo(np.uint64).max).all()
    a, b = np.arange(0, 900, dtype=np.uint64), np.arange(100, 1000, dtype=np.uint64)
    alike = np.mean([(sketch(a * k, 160) == sketch(b * k, 160)).mean() for k in map(np.uint64, range(1, 20))])
    assert abs(alike - 0.8) < 0.04
