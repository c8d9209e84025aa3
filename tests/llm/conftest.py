"""A row builder for the corpus operators' tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Documents from (id, text) pairs, in several partitions."""
    def make(*rows):
        return spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], DOCUMENTS).repartition(3)
    return make
