"""Every batch job equals its reference SQL on the small tables with nulls and repeats."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duck_rows
from tallyline.plans import batch
from tallyline.plans.reference_sql import reference_sql

SQL = reference_sql()
BATCH_JOBS = sorted(name for name in SQL if hasattr(batch, name))


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    df = getattr(batch, name)(spark, odd_dir)
    cols, expected = duck_rows(odd_dir, SQL[name])
    assert_same(df.columns, df.collect(), cols, expected)
