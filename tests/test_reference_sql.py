"""Every job with a reference SQL statement returns the same rows as DuckDB running it."""

import pytest

from sentinelle import jobs, jobs_sql

from .compare import assert_same_rows

CHECKED = [name.lower() for name in dir(jobs_sql) if name.isupper() and not name.startswith("_") and name != "STAGED"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = str(data_dir / folder)
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df, getattr(jobs_sql, name.upper()), root)
