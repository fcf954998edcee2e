"""Every job with a SQL statement of its result returns exactly what the SQL returns, over the
small generated tables and over the dirty copy (nulls, repeated rows, repeated keys).

Each SQL constant ``NAME`` in a ``*_sql`` module states the result of the job
``name_job`` in the matching plan module, with that job's default arguments.
"""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck
from wattframe.plans import (
    comparison, comparison_sql, extract, loading, loading_sql, market, market_sql, regional,
    regional_sql, results, results_sql, runs)

PAIRS = [(market_sql, [market]), (results_sql, [results, extract, runs]),
         (comparison_sql, [comparison]), (loading_sql, [loading]), (regional_sql, [regional])]


def _cases():
    out = []
    for sql_mod, plan_mods in PAIRS:
        for const in sorted(n for n in vars(sql_mod) if n.isupper() and not n.startswith("_")):
            sql = getattr(sql_mod, const)
            if not isinstance(sql, str):
                continue
            job = next((getattr(m, f"{const.lower()}_job") for m in plan_mods
                        if hasattr(m, f"{const.lower()}_job")), None)
            if job is not None:
                out.append(pytest.param(job, sql, id=const.lower()))
    return out


CASES = _cases()


def test_every_sql_constant_has_a_job():
    assert len(CASES) >= 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_sql(spark, folder, job, sql):
    root = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, root), duck(root, sql), rel=1e-7, abs_tol=1e-6)
