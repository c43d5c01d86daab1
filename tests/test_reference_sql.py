"""Every job with a fully determined result equals its reference SQL, row for row."""

from __future__ import annotations

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from spanwright.plans import jobs
from spanwright.plans.references import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": (small_dir, duck_connection(small_dir)),
            "odd": (odd_dir, duck_connection(odd_dir))}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, folder, name):
    location, con = connections[folder]
    result = getattr(jobs, name)(spark, location)
    problem = diff(spark_rows(result), duck_rows(con, REFERENCE_SQL[name]))
    assert problem is None, problem
