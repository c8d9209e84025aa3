"""Rows pivoted inside documents equal those pivoted from flattened answers; merges can be repeated."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from fieldbook.functions import json as J

FORM = 9


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_an_answer_with_the_number_zero_as_id_is_none(spark):
    """Also where all numbers of a document are whole; the text ``"0"`` is an id."""
    answers = [{"id": zero, "label": "Price per kg (USD)", "value": "0.085"} for zero in (0, "0")]
    rows = [(json.dumps({"id": 1, "form_id": FORM, "responses": [a]}),) for a in answers]
    found = spark.createDataFrame(rows, "payload string").select(F.from_json(J.quote_numbers("payload"), "responses array<struct<id: string>>").responses[0].id)
    assert [r[0] for r in found.collect()] == [f"{J.NUMBER_MARK}0{J.NUMBER_MARK}", "0"]
