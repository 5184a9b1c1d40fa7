"""Streaming jobs survive restarts: state and progress come back, nothing repeats."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyline.operators import register
from tallyline.sources.tables import RECORD_SCHEMA, REGISTER_SCHEMA
from tallyline.sources.topics import replay_stream, stream_files
from tallyline.streaming import names, words
from tallyline.streaming.register import running_subset_report
from tallyline.streaming.sinks import latest_per_key, read_batches, run_until_done, start

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _write_records(spark, folder, name, rows):
    data = [(k, v, t, p, o, BASE + dt.timedelta(seconds=s), 0) for (k, v, t, p, o, s) in rows]
    spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_word_totals_resume_without_double_counting(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    first = [(None, "a b c", "words", 0, 0, 1), (None, "d e ", "words", 0, 1, 4)]
    second = [(None, "a b c", "words", 0, 0, 1),        # redelivered copy of offset 0
              (None, "f  g", "words", 0, 2, 5), (None, "", "words", 0, 3, 12)]
    for i, rows in enumerate([first, second]):
        _write_records(spark, src, f"part{i}", rows)
        totals = words.sliding_word_totals(replay_stream(spark, f"{src}/*"))
        run_until_done(start(totals, ck, out, output_mode="update"))
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, words BIGINT"
    final = latest_per_key(read_batches(spark, out, schema), ["window_start"])
    by_end = {int((r["window_end"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()):
              r["words"] for r in final.collect()}
    assert by_end == {5: 5, 10: 8, 15: 9, 20: 9, 25: 4, 30: 1}


def test_name_state_survives_restart(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _write_records(spark, src, "b0", [("A", "a1", "trigrams", 0, 0, 1), ("B", "b1", "trigrams", 1, 0, 2)])
    _write_records(spark, src, "b1", [("A", None, "trigrams", 0, 1, 3), ("C", "c1", "trigrams", 2, 0, 4)])
    for i in range(2):
        state = names.name_state(replay_stream(spark, f"{src}/*", 1))
        run_until_done(start(state, ck, out, output_mode="update"))
    _write_records(spark, src, "b2", [("B", "b2", "trigrams", 1, 5, 9)])
    state = names.name_state(replay_stream(spark, f"{src}/*", 1))
    run_until_done(start(state, ck, out, output_mode="update"))
    batches = read_batches(spark, out, "key STRING, name STRING, offset BIGINT")
    got = {r["key"]: r["name"] for r in latest_per_key(batches, ["key"]).collect()}
    assert got == {"A": "", "B": "b2", "C": "c1"}
    # The last batch only carried key B: A's state came back from the checkpoint.
    last = batches.where(F.col("batch_id") == batches.agg(F.max("batch_id")).first()[0])
    assert [r["key"] for r in last.collect()] == ["B"]


def test_running_report_counts_each_line_once(spark, scratch):
    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    lines = ["a\tPEUGEOT\t1", "b\tFORD\t2", "", "c\tPEUGEOT\tx", "a\tPEUGEOT\t1"]
    schema = REGISTER_SCHEMA
    for i, chunk in enumerate([lines[:2], lines[2:]]):
        rows = [(i * 10 + j, "f", i * 10 + j, v) for j, v in enumerate(chunk)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/p{i}")
        report = running_subset_report(stream_files(spark, f"{src}/*", schema), "PEUGEOT", 2)
        run_until_done(start(report, ck, out, output_mode="complete"))
    batches = read_batches(spark, out, "count_all BIGINT, count_match BIGINT, avg_match DOUBLE, avg_all DOUBLE")
    last = batches.orderBy(F.desc("batch_id")).first()
    whole = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(lines)], schema)
    want = register.subset_report(whole, "PEUGEOT", 2).first()
    assert (last["count_all"], last["count_match"], last["avg_match"], last["avg_all"]) == \
        (want["count_all"], want["count_match"], want["avg_match"], want["avg_all"]) == (4, 3, 1.0, 4 / 3)


def test_state_at_each_batch_keeps_unchanged_keys(spark, scratch):
    from tallyline.streaming.sinks import state_at

    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _write_records(spark, src, "b0", [("A", "a1", "trigrams", 0, 0, 1), ("B", "b1", "trigrams", 1, 0, 2)])
    _write_records(spark, src, "b1", [("A", "a2", "trigrams", 0, 1, 3)])
    state = names.name_state(replay_stream(spark, f"{src}/*", 1))
    run_until_done(start(state, ck, out, output_mode="update"))
    batches = read_batches(spark, out, "key STRING, name STRING, offset BIGINT")
    first = {r["key"]: r["name"] for r in state_at(batches, ["key"], 0).collect()}
    second = {r["key"]: r["name"] for r in state_at(batches, ["key"], 1).collect()}
    assert first == {"A": "a1", "B": "b1"} and second == {"A": "a2", "B": "b1"}


def test_archive_restart_neither_repeats_nor_skips(spark, scratch):
    from tallyline.streaming.offsets import first_deliveries

    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out"
    _write_records(spark, src, "b0", [("A", "x", "messages", 0, 0, 1), (None, "w", "words", 3, 0, 2)])
    for i in range(2):
        if i == 1:   # a redelivered copy of offset 0 and one new record
            _write_records(spark, src, "b1", [("A", "x", "messages", 0, 0, 1),
                                              ("A", "y", "messages", 0, 1, 5)])
        stream = first_deliveries(replay_stream(spark, f"{src}/*"))
        run_until_done(start(stream, ck, out, append=True))
    rows = spark.read.parquet(out).collect()
    assert sorted((r["topic"], r["partition"], r["offset"]) for r in rows) == \
        [("messages", 0, 0), ("messages", 0, 1), ("words", 3, 0)]


@pytest.mark.parametrize("append", [True, False])
def test_new_checkpoint_needs_an_output_of_its_own(spark, scratch, append):
    src, out = f"{scratch}/src", f"{scratch}/out"
    _write_records(spark, src, "b0", [("A", "x", "messages", 0, 0, 1)])
    run_until_done(start(replay_stream(spark, f"{src}/*"), f"{scratch}/ck0", out, append=append))
    _write_records(spark, src, "b1", [("A", "y", "messages", 0, 1, 2)])
    with pytest.raises(FileExistsError):
        start(replay_stream(spark, f"{src}/*"), f"{scratch}/ck1", out, append=append)
    replayed = f"{scratch}/replayed"
    run_until_done(start(replay_stream(spark, f"{src}/*"), f"{scratch}/ck1", replayed, append=append))
    assert sorted(r["value"] for r in spark.read.parquet(replayed).collect()) == ["x", "y"]


def test_arrival_windows_start_with_the_first_run(spark, scratch):
    from tallyline.plans.streams import STARTED_FILE, word_total_arrival_time

    src = f"{scratch}/src"
    for i in range(2):
        _write_records(spark, src, f"b{i}", [(None, "a b", "words", 0, i, i)])
        totals = word_total_arrival_time(spark, "", f"{scratch}/job", records_path=f"{src}/*")
        first = totals.agg(F.min(F.unix_micros("window_start"))).first()[0]
        with open(f"{scratch}/job/checkpoint/{STARTED_FILE}") as started:
            # The first records also count in the three windows that began before the start.
            assert int(started.read()) == first + 15_000_000
