"""Every job that carries expected-result SQL (a ``<JOB>_SQL`` constant beside it) equals that SQL
run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from fieldbook.plans import reports, staging


def _pairs():
    out = []
    for mod in (reports, staging):
        for name in dir(mod):
            if name.endswith("_SQL"):
                out.append((name[:-4].lower(), getattr(mod, name[:-4].lower()), getattr(mod, name)))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_equals_expected_sql(spark, data_root, name, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same(job(spark, folder), duck(folder), sql)
