"""Hard negatives against a direct search, and Strassen's products against plain ones."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fieldbook.llm.hard_negatives import hard_negatives, strassen

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


@pytest.mark.parametrize("shape", [(1, 1, 1), (5, 3, 7), (17, 9, 33), (0, 4, 2), (40, 41, 42)])
@pytest.mark.parametrize("size", [9, 2**31])
def test_products_are_exact(shape, size):
    draw = np.random.default_rng(1)
    a, b = draw.integers(-size, size, shape[:2]), draw.integers(-size, size, shape[1:])
    with np.errstate(over="ignore"):
        assert (strassen(a, b, leaf=2) == a @ b).all()


def search(rows, every):
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, own, a in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in usable if i != anchor)
        for score, positive, label in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            found += [(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 25, 200])
def test_negatives_equal_a_direct_search(spark, block_bytes):
    """Few different values, so that scores tie; with small blocks, anchors are sent out in several."""
    draw = random.Random(3)
    rows = [(i, draw.randrange(4), [draw.choice([-0.5, 0.25, 0.5, 1.0, 0.1]) for _ in range(6)], "clash") for i in range(300)]
    rows += [(300, 1, None, ""), (310, None, [1.0] * 6, ""), (320, 1, [1.0, None] * 3, ""), (330, 2, [math.nan] * 6, ""),
             (340, 2, [math.inf] * 6, ""), (350, 3, [0.0] * 6, ""), (360, 9, [1.0] * 6, "")]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 10 = 0", block_bytes=block_bytes)
    assert sorted(tuple(r) for r in found.collect()) == search(rows, 10)


def test_an_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0
