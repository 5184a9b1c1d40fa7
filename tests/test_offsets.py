"""Stream records counted once by ranges of offsets, against a plain set of ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.sources.topics import stream_files
from tallyline.streaming.offsets import first_deliveries
from tallyline.streaming.sinks import read_batches, run_until_done, start

SCHEMA = "topic string, partition int, offset long, n long"


def test_each_record_passes_once_across_restarts(spark, scratch):
    rng = random.Random(3)
    sent = []
    for run in range(3):
        rows = [("words", p, rng.choice([0, 1 << 20, 5 << 20]) + rng.randrange(60), len(sent) + i)
                for i, p in enumerate([0, 1] * 60)]
        sent += rows
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/in/run{run}")
        stream = stream_files(spark, f"{scratch}/in/*", SCHEMA, 2)
        run_until_done(start(first_deliveries(stream), f"{scratch}/checkpoint", f"{scratch}/out"))
    found = [tuple(row)[:3] for row in read_batches(spark, f"{scratch}/out", SCHEMA).collect()]
    assert sorted(found) == sorted({row[:3] for row in sent})
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    assert state.count() == 6


def test_state_grows_with_gaps_not_with_records(spark, scratch):
    rows = spark.range(0, 50_000, 1, 4).select(
        F.lit("words").alias("topic"), F.lit(0).alias("partition"),
        F.expr("id + id div 10000").alias("offset"), F.col("id").alias("n"))
    rows.write.parquet(f"{scratch}/in/a")
    stream = stream_files(spark, f"{scratch}/in/*", SCHEMA, 1)
    run_until_done(start(first_deliveries(stream), f"{scratch}/checkpoint", f"{scratch}/out"))
    assert read_batches(spark, f"{scratch}/out", SCHEMA).count() == 50_000
    kept = spark.read.format("statestore").load(f"{scratch}/checkpoint").select("value.*").first()
    assert list(kept.groupState.first) == [0, 10001, 20002, 30003, 40004]
