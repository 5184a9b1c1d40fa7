"""Name changelog operators on a small changelog."""

from __future__ import annotations

import datetime as dt

from tallyline.operators import names
from tallyline.operators.upsert import NameTable
from tallyline.sources.tables import RECORD_SCHEMA

BASE = dt.datetime(2026, 3, 2, 8, tzinfo=dt.timezone.utc)


def _rec(key, value, partition, offset, minutes):
    return (key, value, "trigrams", partition, offset, BASE + dt.timedelta(minutes=minutes), 0)


ROWS = [
    _rec("ABC", "Ann", 1, 0, 10), _rec("ABC", "Ann B", 1, 5, 30), _rec("ABC", None, 1, 9, 50),
    _rec("XYZ", "Xi", 2, 3, 20), _rec("XYZ", "Xi", 2, 3, 20),          # a redelivered copy
    _rec("xyz", "", 3, 1, 25), _rec("XYZ", "Late", 2, 7, 15),          # offset wins over time
    _rec(None, "nobody", 4, 0, 5),
]


def test_latest_and_compacted(spark):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA)
    latest = {r["key"]: (r["value"], r["offset"]) for r in names.latest_records(df).collect()}
    assert latest == {"ABC": (None, 9), "XYZ": ("Late", 7), "xyz": ("", 1)}
    compacted = {r["key"] for r in names.compacted_records(df).collect()}
    assert compacted == {"XYZ", "xyz"}


def test_changelog_and_intervals(spark):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA)
    log = names.name_changelog(df).collect()
    assert len(log) == 6 and {r["name"] for r in log if r["offset"] == 9} == {""}
    spans = {(r["key"], r["offset"]): r for r in names.name_validity_intervals(df).collect()}
    assert spans[("XYZ", 7)]["valid_to"] == spans[("XYZ", 3)]["valid_from"]   # by time order
    assert spans[("XYZ", 3)]["valid_to"] is None


def test_names_as_of(spark):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA)
    at = BASE + dt.timedelta(minutes=40)
    got = {r["key"]: r["name"] for r in names.names_as_of(df, at).collect()}
    assert got == {"ABC": "Ann B", "XYZ": "Xi", "xyz": ""}


def test_upsert_is_idempotent_and_cutoff_free(spark, scratch):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA)
    rows = names.as_name_rows(names.changelog(df))
    expected = sorted(names.merge_latest(rows.limit(0), rows).collect())
    for i, cutoff in enumerate([0, 22, 60]):
        t = BASE + dt.timedelta(minutes=cutoff)
        table = NameTable(spark, f"{scratch}/t{i}", buckets=4)
        table.create(names.merge_latest(rows.limit(0), rows.where(rows.timestamp < t)))
        slice_ = rows.where(rows.timestamp >= t)
        table.upsert(slice_)
        assert sorted(table.read().collect()) == expected
        table.upsert(slice_)
        assert sorted(table.read().collect()) == expected


def test_validity_intervals_across_ranges(spark):
    # One busy key renamed every 7 minutes for hours, with two records at the same time.
    rows = [_rec("BUSY", f"n{i}", 0, i, 7 * i) for i in range(30)]
    rows.append(_rec("BUSY", "tie", 0, 100, 7 * 10))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {r["offset"]: (r["valid_to"].timestamp() if r["valid_to"] else None)
           for r in names.name_validity_intervals(df, range_s=1800).collect()}
    ordered = sorted((r[5].timestamp(), r[4]) for r in rows)       # by (timestamp, offset)
    want = {off: (ordered[i + 1][0] if i + 1 < len(ordered) else None)
            for i, (_ts, off) in enumerate(ordered)}
    assert got == want


def test_upsert_keeps_the_stored_bucket_count(spark, scratch):
    df = spark.createDataFrame(ROWS, RECORD_SCHEMA)
    rows = names.as_name_rows(names.changelog(df))
    NameTable(spark, f"{scratch}/t", buckets=3).create(rows.limit(0).unionByName(rows.limit(2)))
    reopened = NameTable(spark, f"{scratch}/t", buckets=50)
    assert reopened.buckets == 3
    reopened.upsert(rows)
    assert sorted(reopened.read().collect()) == sorted(names.merge_latest(rows.limit(0), rows).collect())


def test_erasing_deleted_users_twice_changes_nothing(spark, data_root, scratch):
    from tallyline.operators.names import without_deleted_users
    from tallyline.plans import batch
    from tallyline.sources.tables import read_records

    folder = f"{data_root}/sf0.1"  # smaller tables hold no requests
    for _ in range(2):  # the second run replaces the first one's archive
        left = batch.erase_deleted_users(spark, folder, scratch)
    everything = read_records(spark, folder, "message_records").union(
        read_records(spark, folder, "name_records")).distinct()
    assert 0 < left.count() < everything.count()
    again = without_deleted_users(left)
    assert again.exceptAll(left).count() == left.exceptAll(again).count() == 0
    no_requests = everything.where("topic = 'messages' OR value IS NOT NULL")
    assert without_deleted_users(no_requests).count() == no_requests.count()
