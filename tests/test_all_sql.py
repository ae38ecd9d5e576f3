"""Every job that has a SQL statement matches it on a mid-size and an irregular data set."""

from __future__ import annotations

import pytest

from statusfold import jobs
from statusfold.plans.sql_statements import statements
from tests.conftest import duck_views, rows_of, sql_rows

NAMES = sorted(n for n in statements() if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, path)
    columns, expected = sql_rows(duck_views(path), statements()[name])
    assert df.columns == list(columns)
    assert rows_of(df) == expected
