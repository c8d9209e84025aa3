"""Encoding, packing and token totals against the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fieldbook.llm.bpe import codec, decode_documents, default_vocabulary, encode_documents
from fieldbook.llm.packing import pack_documents, partition_bounds
from fieldbook.llm.token_totals import commit_batch, count_tokens, read_totals, signed_changes

TEXTS = ["Hello, it's  a test.", "", None, "ΑΣ ΣΑΣ", "x<|endoftext|>y <|ENDOFTEXT|>", "a\x1cb\xa0c", "ab" * 700, "z" * 97, "漢字 かな 😀 1234 ½",
         "İstanbul é ﬁ", "the the the", "don't STOP now"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def test_ids_and_decoded_text_are_the_library_s(documents, library):
    coded = decode_documents(encode_documents(documents(*enumerate(TEXTS)))).collect()
    assert len(coded) == len(TEXTS)
    for row in coded:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)


def test_words_end_where_the_library_ends_them(library):
    letters = list("abzESTdlmrv'''.,;:!?-_*/()[]{}~`^|$%& \t\n019éÉßüÿÀ×÷İıΣσς ’—中\u0338\u093c\u0301\u0958")
    draw = random.Random(5)
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(5000)]
    ids, ends = codec(default_vocabulary()).encode(pa.array(texts))
    for text, found in zip(texts, np.split(ids, ends[:-1])):
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_tasks_begin_at_equal_shares_of_tokens():
    sample = [(topic, place, 10) for topic in (2, 1) for place in range(50)]
    assert partition_bounds(sample, 4) == [(1, 24), (1, 49), (2, 24)]
    assert partition_bounds([], 4) == partition_bounds(sample, 1) == []


def test_every_token_is_packed_once(documents, library):
    texts = [*TEXTS, *(f"word{i % 7} common text {i} " * (i % 90) for i in range(200))]
    pieces = sorted(pack_documents(documents(*enumerate(texts))).collect(), key=lambda r: (r.doc_id, r.start))
    whole, filled = {}, {}
    for p in pieces:
        assert p.start == len(whole.setdefault(p.doc_id, []))
        whole[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert whole[i] == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for spans in filled.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end == 2048 or end < 2048 and end & (end - 1) == 0


def test_related_documents_share_a_window(spark, library):
    topics = ["granite basalt quartz feldspar", "violin cello sonata quartet"]
    docs = spark.createDataFrame([(i, f"{topics[i % 2]} " * 100) for i in range(16)], "doc_id long, text string").coalesce(1)
    windows = {}
    for p in pack_documents(docs).collect():
        windows.setdefault(p.sequence_id, set()).add(p.doc_id % 2)
    assert sum(len(topics) > 1 for topics in windows.values()) <= 1


def test_related_documents_meet_from_all_partitions(spark, library, monkeypatch):
    monkeypatch.setattr("fieldbook.llm.packing.SHARD_TOKENS", 8000)
    topics = ["granite basalt quartz feldspar", "violin cello sonata quartet", "tomato onion garlic basil", "anchor harbour vessel sailor",
              "planet comet orbit galaxy", "judge verdict court appeal", "goalkeeper striker penalty referee", "enzyme protein membrane nucleus"]
    docs = spark.createDataFrame([(i, f"{topics[i % 8]} " * 50) for i in range(320)], "doc_id long, text string").repartition(16)
    windows = {}
    for p in pack_documents(docs).collect():
        windows.setdefault(p.sequence_id, set()).add(p.doc_id % 8)
    assert sum(len(found) > 1 for found in windows.values()) <= 12 < len(windows) / 2


def test_nothing_to_pack(documents):
    assert pack_documents(documents((1, "a")).limit(0)).count() == 0


def test_totals_follow_signed_batches(documents, tmp_path):
    store, first = str(tmp_path / "totals"), count_tokens(documents((1, "one two"), (2, "three"), (3, None)))
    assert commit_batch(signed_changes(None, first), store, "load")
    assert not commit_batch(signed_changes(None, first), store, "load")
    (row,) = read_totals(first.sparkSession, store).collect()
    assert (row.source, row.documents, row.tokens) == ("s", 3, 3)
    revised = count_tokens(documents((2, "three four five")))
    commit_batch(signed_changes(first.where("doc_id = 2"), revised), store, "revision")
    commit_batch(signed_changes(first.where("doc_id = 1"), None), store, "deletion")
    (row,) = read_totals(first.sparkSession, store).collect()
    assert (row.documents, row.tokens) == (2, 3)
