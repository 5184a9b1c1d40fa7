"""Long-running streams: start on a cadence, take new files as they land, stop."""

from __future__ import annotations

import datetime as dt

from tallyline.operators import words as batch_words
from tallyline.plans import live
from tallyline.sources.tables import RECORD_SCHEMA
from tallyline.streaming.feed import FEED_SCHEMA
from tallyline.streaming.names import PREVIEW_SCHEMA
from tallyline.streaming.sinks import latest_per_key, read_batches

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _land(spark, folder, name, rows):
    data = [(k, v, t, p, o, BASE + dt.timedelta(seconds=s), 0) for (k, v, t, p, o, s) in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    return data


def test_live_word_totals_follow_new_files(spark, scratch):
    landed = f"{scratch}/words"
    first = _land(spark, landed, "f0", [(None, "a b c", "words", 0, 0, 1), (None, "d", "words", 0, 1, 7)])
    query = live.start_word_totals(live.topic_source(spark, "words", folder=f"{landed}/*"),
                                   f"{scratch}/ck", f"{scratch}/out", cadence="100 milliseconds")
    try:
        query.processAllAvailable()
        second = _land(spark, landed, "f1", [(None, "e  f", "words", 0, 2, 8)])
        query.processAllAvailable()
    finally:
        query.stop()
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, words BIGINT"
    got = latest_per_key(read_batches(spark, f"{scratch}/out", schema), ["window_start"])
    want = batch_words.word_window_totals(spark.createDataFrame(first + second, RECORD_SCHEMA))
    assert sorted(got.collect()) == sorted(want.collect())


def test_live_feed_labels_each_message_once(spark, scratch):
    msgs, names = f"{scratch}/m", f"{scratch}/n"
    _land(spark, names, "n0", [("A", "Ann", "trigrams", 0, 0, 1)])
    _land(spark, msgs, "m0", [("A", " hi", "messages", 1, 0, 2), ("B", " yo", "messages", 2, 0, 3)])
    query = live.start_message_feed(live.topic_source(spark, "messages", folder=f"{msgs}/*"),
                                    live.topic_source(spark, "trigrams", folder=f"{names}/*"),
                                    f"{scratch}/ck", f"{scratch}/out", cadence="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    fed = read_batches(spark, f"{scratch}/out/feed", FEED_SCHEMA)
    rows = {r["msg"]: r for r in fed.collect()}
    assert set(rows) == {" hi", " yo"}
    assert rows[" hi"]["name"] == "Ann" and rows[" yo"]["name"] == "? B"
    assert rows[" hi"]["line"].endswith("] Ann:  hi")
    assert read_batches(spark, f"{scratch}/out/preview", PREVIEW_SCHEMA).count() == 1


def test_live_archive_lands_each_record_once(spark, scratch):
    landed = f"{scratch}/records"
    _land(spark, landed, "f0", [("A", "x", "messages", 0, 0, 1), (None, "w", "words", 1, 0, 2)])
    query = live.start_archive(live.topic_source(spark, "all", folder=f"{landed}/*"),
                               f"{scratch}/ck", f"{scratch}/out", cadence="100 milliseconds")
    try:
        query.processAllAvailable()
        _land(spark, landed, "f1", [("A", "x", "messages", 0, 0, 1), ("A", "y", "messages", 0, 1, 3)])
        query.processAllAvailable()
    finally:
        query.stop()
    ids = sorted((r["topic"], r["partition"], r["offset"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert ids == [("messages", 0, 0), ("messages", 0, 1), ("words", 1, 0)]
