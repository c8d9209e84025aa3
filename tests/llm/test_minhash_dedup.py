"""Near duplicates by shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fieldbook.llm import minhash_dedup as M


def plain_components(texts: dict, words: int, percent: int) -> dict:
    """The smallest id that each text reaches over links between any two texts."""
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w)} if 0 < len(w) < words else {tuple(w[j:j + words]) for j in range(len(w) - words + 1)}
    least = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and least[b] < least[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i]) for i in texts}


def edited(draw: random.Random, words: list[str], share: float) -> str:
    return " ".join(w if draw.random() > share else f"x{draw.randrange(10**6)}" for w in words)


@pytest.mark.parametrize("block", [1_000_000, 20_000])
def test_components_equal_a_comparison_of_all_pairs(documents, monkeypatch, block):
    """A family of edited copies, short texts, quoted passages and odd rows; small blocks cut the family into several."""
    monkeypatch.setattr(M, "BLOCK_VALUES", block)
    draw = random.Random(2)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    texts = [edited(draw, base, draw.choice([0.01, 0.02, 0.05, 0.1])) for _ in range(90)]
    passage = " ".join(base[:60])
    texts += [passage + " " + " ".join(f"v{draw.randrange(10**6)}" for _ in range(draw.choice([5, 60]))) for _ in range(30)]
    texts += ["One two", "one  TWO", "one", "a b c", "a b c d", "", None, " \t\n", "É é", "é É", "x " * 500, "x " * 400]
    texts += [texts[0], texts[3].upper()]
    given = dict(enumerate(texts, 10))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in M.near_duplicates(documents(*given.items()), shingle_words=3, least_percent=85).collect()}
    assert found == plain_components(given, 3, 85)


def test_shared_values_are_counted_rare_or_frequent():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, top, 60)) for top in [70] * 50 + [4000] * 50]
    shared = M.common_values(np.concatenate(sets), np.repeat(np.arange(100), [len(s) for s in sets]), 100)
    for i in range(100):
        for j in range(i):
            assert shared[i, j] == shared[j, i] == len(np.intersect1d(sets[i], sets[j]))


def test_the_union_of_sketches_estimates_similarity():
    a, b = np.array([[1, 2, 3, 4]]), np.array([[2, 3, 5, 6]])
    assert M.union_overlap(a, b, 4)[0] == 2 / 4
    top = np.iinfo(np.int64).max
    assert M.union_overlap(np.array([[1, 2, top, top]]), np.array([[1, top, top, top]]), 4)[0] == 1 / 2


def test_ids_that_are_missing_or_repeated(spark, documents):
    text = "one two three four five six"
    rows = M.near_duplicates(documents((None, text), (7, text), (7, text), (7, "other words than those above")))
    assert sorted(r.component_id for r in rows.collect()) == [7, 7, 7, 7]
    assert M.near_duplicates(documents((1, "a")).limit(0)).count() == 0
