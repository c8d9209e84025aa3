"""Every job of the plan and streaming modules runs on the odd tables (nulls, repeated rows
and keys) and returns a stable schema."""

from __future__ import annotations

import inspect

import pytest

from fieldbook.plans import ingest, loads, reports, staging
from fieldbook.streaming import jobs as streams


def _jobs():
    out = []
    for mod in (reports, staging, ingest, loads, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_optional:
                out.append((name, fn))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("scale", ["odd"])
@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_job_runs(spark, data_root, name, fn, scale):
    df = fn(spark, f"{data_root}/{scale}")
    schema = df.schema
    df.collect()
    assert fn(spark, f"{data_root}/{scale}").schema == schema
