"""Every job that has expected-result SQL returns the same rows as that SQL.

The SQL runs in DuckDB over the same source tables; both sides use the same
data-derived default parameters.  The ``odd`` folder carries NULLs, exact
copies and repeated keys; ``sf0.001`` is a clean small scale.
"""

import os

import pytest

from spendlens.plans import clean, coverage, indicators
from spendlens.expected_sql import has_expected_sql, expected_sql
from tests.compare import assert_same_rows, duckdb_over

JOBS = {
    name[: -len("_job")]: getattr(module, name)
    for module in (indicators, coverage, clean)
    for name in dir(module)
    if name.endswith("_job")
}
WITH_SQL = sorted(name for name in JOBS if has_expected_sql(name))


def test_most_jobs_have_expected_sql():
    assert len(WITH_SQL) >= 45


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_expected_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    got = JOBS[name](spark, tables_dir).collect()
    want = duckdb_over(tables_dir).execute(expected_sql(name)).fetchall()
    assert_same_rows(got, want)
