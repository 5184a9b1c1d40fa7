"""Every batch job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck_rows
from tallyline.plans import batch
from tallyline.plans.reference_sql import reference_sql

SQL = reference_sql()
BATCH_JOBS = sorted(name for name in SQL if hasattr(batch, name))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql(spark, sf_dir, name):
    df = getattr(batch, name)(spark, sf_dir)
    rows = df.collect()
    cols, expected = duck_rows(sf_dir, SQL[name])
    assert_same(df.columns, rows, cols, expected)
