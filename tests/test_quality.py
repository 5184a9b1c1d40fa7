"""Quality reports against brute force on built records."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tallyline.operators import quality
from tallyline.sources.tables import RECORD_SCHEMA

BASE = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("offset_range", [1, 3, 50])
def test_lateness_matches_brute_force(spark, offset_range):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        for i in range(40):
            secs = i * 2 + (-rng.randint(1, 60) if rng.random() < 0.15 else 0)
            rows.append(("k", f"v{i}", "messages", part, i * 2, BASE + dt.timedelta(seconds=secs), 0))
    rows += rows[:5]                                   # redelivered copies
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {(r["partition"], r["offset"]): r["lateness_us"]
           for r in quality.late_records(df, offset_range).collect()}
    want = {}
    for part in range(3):
        seen = []
        for r in sorted({x for x in rows if x[3] == part}, key=lambda x: x[4]):
            t = r[5].timestamp() * 1e6
            want[(part, r[4])] = int(max(0, max(seen, default=t) - t))
            seen.append(t)
    assert got == want


def test_partition_health_counts(spark):
    rows = [("a", "x", "messages", 0, 0, BASE, 0), ("a", "x", "messages", 0, 0, BASE, 0),
            ("a", "x", "messages", 0, 5, BASE, 0),                      # retry under a new offset
            ("b", "y", "messages", 0, 7, BASE - dt.timedelta(seconds=3), 0)]  # late by 3 s
    r = quality.topic_partition_health(spark.createDataFrame(rows, RECORD_SCHEMA)).first()
    assert (r["rows"], r["records"], r["copies"], r["retries"]) == (4, 3, 1, 1)
    assert (r["first_offset"], r["last_offset"], r["offset_gaps"]) == (0, 7, 5)
    assert (r["late_records"], r["max_lateness_s"]) == (1, 3.0)
