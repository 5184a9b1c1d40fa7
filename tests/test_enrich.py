"""Enrichment: the as-of join against brute force, and the feed stream's batch rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyline.operators import enrich
from tallyline.sources.tables import RECORD_SCHEMA
from tallyline.streaming import feed
from tallyline.sources.topics import replay_stream
from tallyline.streaming.sinks import read_batches, run_until_done, start

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rec(key, value, topic, partition, offset, seconds):
    return (key, value, topic, partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def _brute_force(messages, updates, interval):
    """For each message, scan every update (quadratic, for checking only)."""
    def bucket(s):
        return int((s * 1_000_000) // int(round(interval * 1_000_000)))
    out = {}
    for (key, value, _t, part, off, ts, _tt) in messages:
        s = (ts - BASE).total_seconds()
        best = None
        for (ukey, uval, _ut, _up, uoff, uts, _utt) in updates:
            if ukey is None or ukey != key:
                continue
            us = (uts - BASE).total_seconds()
            if bucket(us) <= bucket(s):
                cand = (bucket(us), uoff, "" if uval is None else uval)
                if best is None or cand[:2] > best[:2]:
                    best = cand
        name = best[2] if best else "? " + ("null" if key is None else key)
        out[(part, off)] = (key, value, name)
    return out


def _random_case(seed):
    rng = random.Random(seed)
    keys = ["A", "B", "b", "B ", "C", None]
    updates, messages = [], []
    for i in range(60):
        k = rng.choice(keys[:-1])
        val = rng.choice([f"n{i}", "", None])
        updates.append(_rec(k, val, "trigrams", 1, i, rng.uniform(0, 120)))
    updates.append(_rec(None, "ghost", "trigrams", 1, 999, 1.0))   # keyless: ignored
    for i in range(200):
        messages.append(_rec(rng.choice(keys), f"m{i}", "messages", 2, i, rng.uniform(0, 130)))
    messages.append(messages[5])                                    # a redelivered copy
    return messages, updates


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("interval,range_s", [(5.0, 10.0), (5.0, 5.0), (1e-6, 7.0), (2.0, 60.0)])
def test_as_of_matches_brute_force(spark, seed, interval, range_s):
    messages, updates = _random_case(seed)
    m = spark.createDataFrame(messages, RECORD_SCHEMA)
    u = spark.createDataFrame(updates, RECORD_SCHEMA)
    got = enrich.enrich_as_of(m, u, interval, range_s).collect()
    want = _brute_force(messages, updates, interval)
    assert len(got) == len(want)
    for r in got:
        assert (r["uid"], r["msg"], r["name"]) == want[(r["partition"], r["offset"])]


def test_left_join_latest_and_unknown_senders(spark):
    updates = [_rec("A", "a1", "trigrams", 0, 0, 10), _rec("A", None, "trigrams", 0, 1, 20),
               _rec("B", "b1", "trigrams", 0, 2, 30)]
    messages = [_rec("A", "m0", "messages", 1, 0, 1), _rec("B", "m1", "messages", 1, 1, 31),
                _rec("C", "m2", "messages", 1, 2, 40), _rec(None, "m3", "messages", 1, 3, 41),
                _rec("B", "m4", "messages", 1, 4, 29)]
    m = spark.createDataFrame(messages, RECORD_SCHEMA)
    u = spark.createDataFrame(updates, RECORD_SCHEMA)
    latest = {r["offset"]: r["name"] for r in enrich.left_join_latest(m, u).collect()}
    assert latest == {0: "", 1: "b1", 2: "? C", 3: "? null", 4: "b1"}
    unknown = {r["offset"] for r in enrich.unknown_sender_messages(m, u).collect()}
    # m0 comes before A's first name; m4 is in bucket 5 and B is named in bucket 6.
    assert unknown == {0, 2, 3, 4}


BATCHES = [
    # (messages, names) per micro-batch; times are seconds, bucket = 5 s
    ([("A", "m0", 0, 1.0)], []),
    ([("A", "m1", 1, 5.1)], [("A", "a1", 0, 5.2), ("A", "a2", 1, 6.0), ("B", "b1", 2, 9.0)]),
    ([("B", "m2", 2, 10.5), ("A", "m3", 3, 11.0), (None, "m4", 4, 12.0)], [("B", None, 3, 14.0)]),
    ([("A", "m5", 5, 15.5)], []),
]
EXPECTED = {"m0": "? A", "m1": "a2", "m2": "", "m3": "a2", "m4": "? null", "m5": "a2"}


def _write_batch(spark, folder, b, msgs, names):
    rows = [_rec(k, v, "messages", 0, off, s) for (k, v, off, s) in msgs]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/messages/b{b}")
    rows = [_rec(k, v, "trigrams", 0, off, s) for (k, v, off, s) in names]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/names/b{b}")


def _run_feed(spark, folder):
    records = feed.feed_records(replay_stream(spark, f"{folder}/messages/*"),
                                replay_stream(spark, f"{folder}/names/*"))
    run_until_done(start(records, f"{folder}/checkpoint", f"{folder}/out",
                         write=feed.feed_writer(f"{folder}/out")))
    return spark.read.parquet(f"{folder}/out/feed").collect()


def test_feed_batches_and_restart(spark, scratch):
    for b, (msgs, names) in enumerate(BATCHES):
        _write_batch(spark, scratch, b, msgs, names)
        rows = _run_feed(spark, scratch)           # every run restarts on the same checkpoint
    assert sorted(r["msg"] for r in rows) == sorted(EXPECTED)   # no repeats, no losses
    assert {r["msg"]: r["name"] for r in rows} == EXPECTED
    line = next(r["line"] for r in rows if r["msg"] == "m4")
    assert line.startswith("[") and line.endswith("] ? null: m4")


def test_feed_keeps_late_messages_and_drops_copies(spark, scratch):
    late = [
        # m1 again, m6 with a lower offset than others, m7 from before A was renamed
        ([("A", "m1", 1, 5.1), ("A", "m7", 8, 7.0), ("A", "m8", 9, 21.0)], [("A", "a3", 4, 20.0)]),
        ([("A", "m6", 7, 8.0)], []),
    ]
    for b, (msgs, names) in enumerate(BATCHES + late):
        _write_batch(spark, scratch, b, msgs, names)
        rows = _run_feed(spark, scratch)
    assert len(rows) == len(EXPECTED) + 3
    assert {r["msg"]: r["name"] for r in rows} == EXPECTED | {"m6": "a2", "m7": "a2", "m8": "a3"}


def test_retried_feed_batch_adds_nothing(spark, scratch):
    records = [_rec("A", "hi", "messages", 0, 0, 6), _rec("A", "Ann", "trigrams", 0, 0, 5)]
    batch = (spark.createDataFrame(records, RECORD_SCHEMA)
             .withColumn("is_name", F.col("topic") == "trigrams"))
    write = feed.feed_writer(f"{scratch}/out")
    for _ in range(2):
        write(batch, 0)
    rows = read_batches(spark, f"{scratch}/out/feed", feed.FEED_SCHEMA).collect()
    assert [(r["msg"], r["name"]) for r in rows] == [("hi", "Ann")]


def test_sender_hourly_activity_uses_the_name_at_the_hours_end(spark):
    hour = 3600
    updates = [_rec("A", "early", "trigrams", 0, 0, 10), _rec("A", "late", "trigrams", 0, 1, hour - 1),
               _rec("A", "next", "trigrams", 0, 2, hour + 5)]
    messages = [_rec("A", "a b", "messages", 1, 0, 20), _rec("A", None, "messages", 1, 1, 30),
                _rec("A", "c", "messages", 1, 2, hour + 10), _rec(None, "x y z", "messages", 1, 3, 40),
                _rec("A", "a b", "messages", 1, 0, 20)]                       # a redelivered copy
    rows = enrich.sender_hourly_activity(spark.createDataFrame(messages, RECORD_SCHEMA),
                                         spark.createDataFrame(updates, RECORD_SCHEMA)).collect()
    got = {(int((r["hour"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r["uid"]):
           (r["name"], r["messages"], r["words"]) for r in rows}
    assert got == {(0, "A"): ("late", 2, 2), (hour, "A"): ("next", 1, 1), (0, None): ("? null", 1, 3)}
