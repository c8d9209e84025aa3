"""The least score a query takes along never excludes one of its nearest vectors."""

from __future__ import annotations

import numpy as np

from fieldbook.llm.vector_search import least_scores


def test_least_score_is_a_lower_bound():
    rng = np.random.default_rng(5)
    vectors, cells, ids = rng.normal(size=(400, 6)), rng.integers(0, 9, 400), np.arange(400)
    some = rng.permutation(400)[:150]
    asked, visits = np.arange(0, 400, 2), [[1, 4, 7], [0], list(range(9)), []] * 50
    floors = least_scores(ids[some], vectors[some], cells[some], asked, vectors[asked], visits, k=5)
    for q, visited, floor in zip(asked, visits, floors):
        usable = np.isin(cells, visited) & (ids != q)
        best = np.sort(vectors[usable] @ vectors[q])[::-1]
        assert floor <= best[4] if len(best) >= 5 else floor == -np.inf
    assert max(floors) > 0 and floors[3] == -np.inf
