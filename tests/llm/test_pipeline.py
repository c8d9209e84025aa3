"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldbook.llm.bpe import default_vocabulary


def test_stages_follow_each_other(documents, tmp_path):
    # Made-up texts, one with an invented address.
    body = "the and of to in is that for with as " * 40
    docs = documents((1, body + "one"), (2, body + "one"), (3, "12345"), (4, "write to joe.doe@example.org about the other thing entirely"), (5, None))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(docs.sparkSession, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {2: body + "one", 4: "write to [EMAIL] about the other thing entirely"}
    ids, library = {}, Tokenizer.from_file(default_vocabulary())
    for piece in sorted(corpus_pipeline.run(docs.sparkSession, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.start)):
        ids.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4").tolist())
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
    assert ids == {r.doc_id: [*library.encode(r.text, add_special_tokens=False).ids, 1] for r in kept.collect()}


@pytest.mark.parametrize("stage", [s for name, s in corpus_pipeline.STAGES if name != "exact_dedup"])
def test_workers_get_long_texts_in_small_batches(documents, tmp_path, stage):
    spark = documents((1, "a")).sparkSession
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    stage(spark, documents((1, "some words"), (2, "and others")), str(tmp_path))

    def sizes(batches):
        yield from (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"]) for b in batches)

    texts = spark.range(0, 20, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    assert texts.mapInArrow(sizes, "size long").agg(F.max("size")).head()[0] < 8 << 20
