"""Exact and near duplicates against direct comparisons of all texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from fieldbook.llm.components import connected_components
from fieldbook.llm.exact_dedup import drop_copies, find_copies
from fieldbook.llm.simhash_dedup import drop_near_copies, fingerprint, link_fingerprints, near_duplicates


def test_equal_texts_form_groups(documents):
    long = "x" * 100_000
    docs = documents((1, "a"), (2, "b"), (3, "a"), (4, None), (5, ""), (6, long + "1"), (7, long + "2"), (8, long + "1"), (None, "b"), (9, "é"))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(docs).collect()}
    assert got == {1: (3, 2, False), 3: (3, 2, True), 2: (2, 2, True), None: (2, 2, False), 4: (5, 2, False), 5: (5, 2, True),
                   6: (8, 2, False), 8: (8, 2, True), 7: (7, 1, True), 9: (9, 1, True)}
    assert drop_copies(docs.where("doc_id is not null")).count() == 6


def test_one_row_of_equal_texts_stays_whatever_its_id(documents):
    docs = documents((1, "loaded twice"), (1, "loaded twice"), (2, "a copy"), (3, "a copy"), (2, "only here"))
    assert sorted(r.kept for r in find_copies(docs).collect()) == [False, False, True, True, True]
    assert {(r.doc_id, r.text) for r in drop_copies(docs).collect()} == {(1, "loaded twice"), (3, "a copy"), (2, "only here")}
    assert {(r.doc_id, r.text) for r in drop_near_copies(docs).collect()} == {(1, "loaded twice"), (2, "a copy"), (2, "only here")}
    assert drop_copies(docs).count() == drop_near_copies(docs).count() == 3


def test_too_many_repeated_keys_only_mean_more_hashing(documents, monkeypatch):
    monkeypatch.setattr("fieldbook.llm.exact_dedup.SENT_KEYS", 0)
    got = find_copies(documents((1, "aa"), (2, "ab"), (3, "aa"))).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 3, 2: 2, 3: 3}


def test_clashing_columns_are_replaced(documents):
    found = find_copies(documents((1, "a")).selectExpr("*", "'z' as kept", "7 as extra"))
    assert sorted(found.columns) == sorted(["doc_id", "lang", "source", "n_chars", "extra", "keep_id", "group_size", "kept"])


def test_fingerprint_counts_bits():
    assert fingerprint(b"") == fingerprint(b" \t\n") == 0
    assert fingerprint(b"One two THREE") == fingerprint(b"one  two\nthree")
    assert fingerprint(b"a b c a b c a b c") == fingerprint(b"a b c a b c a b c".upper())


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_is_near(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints)[:20]:
        for _ in range(6):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(p)
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    edges = link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), bits)
    roots = {r.node: r.root for r in connected_components(edges).collect()}
    parent = {p: p for p in signed}

    def top(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= bits:
            parent[max(top(a), top(b))] = min(top(a), top(b))
    assert {p: roots.get(p, p) for p in signed} == {p: top(p) for p in signed}


def test_long_paths_are_one_component(spark):
    order = random.Random(5).sample(range(300), 300)
    edges = spark.createDataFrame([*zip(order, order[1:]), (7, 7), (None, 3)], "a long, b long")
    assert {r.root for r in connected_components(edges).collect()} == {0}


def test_near_copies_keep_the_smallest_id(documents):
    words = [f"w{i}" for i in range(2000)]
    near = [*words[:-1], "other"]
    docs = documents((5, " ".join(words)), (3, " ".join(near)), (4, " ".join(words)), (8, None), (9, ""), (7, "quite another text here"))
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {5: 3, 3: 3, 4: 3, 8: 8, 9: 8, 7: 7}
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == [3, 7, 8]
    assert near_duplicates(docs.limit(0)).count() == 0
