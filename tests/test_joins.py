"""Joins that spread busy keys: the plain join's rows, from several tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyline.operators import enrich
from tallyline.operators.joins import busy_keys, spread_join


@pytest.fixture(scope="module")
def messages(spark):
    """400,000 records, half of them by one sender, a quarter by nobody."""
    return spark.range(0, 400_000, 1, 4).select(
        F.pmod("id", F.lit(60)).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.expr("CASE WHEN id % 2 = 0 THEN 'HOT' WHEN id % 4 = 1 THEN 'k' || id % 997 END").alias("key"),
        F.concat(F.lit("text "), "id").alias("value"), F.timestamp_seconds("id").alias("timestamp"))


def _tasks(joined, key):
    """How many rows of a key each task put out."""
    return Counter(row.task for row in joined.where(F.col(key).eqNullSafe("HOT"))
                   .select(F.spark_partition_id().alias("task")).collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_same_rows_as_the_plain_join_in_several_tasks(uncoalesced, messages, how):
    names = uncoalesced.createDataFrame(
        [("HOT", "Hot"), ("HOT", "Hotter")] + [(f"k{i}", f"n{i}") for i in range(500)],
        "key string, name string")
    found = spread_join(messages, names.hint("merge"), "key", how)
    plain = messages.join(names, "key", how).select(*found.columns)
    assert found.count() == plain.count() and found.exceptAll(plain).count() == 0
    tasks = _tasks(found, "key")
    assert len(tasks) > 3 and max(tasks.values()) < 0.6 * sum(tasks.values())


def test_a_busy_sender_is_spread_beside_an_aggregate(uncoalesced, messages):
    names = uncoalesced.createDataFrame(
        [("HOT", "Hot", 0, 1), ("k1", "One", 0, 2)], "key string, value string, partition int, offset long"
    ).withColumn("timestamp", F.timestamp_seconds(F.col("offset") + 10_000_000))
    key = "spark.sql.autoBroadcastJoinThreshold"
    uncoalesced.conf.set(key, "-1")
    try:
        for job in (enrich.left_join_latest, enrich.unknown_sender_messages, enrich.feed_corrections):
            tasks = _tasks(job(messages, names), "uid")
            assert sum(tasks.values()) == 200_000
            assert len(tasks) > 3 and max(tasks.values()) < 120_000
    finally:
        uncoalesced.conf.unset(key)


def test_few_rows_and_none_join_as_ever(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "key string, n int")
    right = spark.createDataFrame([("a", "x"), (None, "y")], "key string, name string")
    assert busy_keys(left, "key", 8) == busy_keys(left.limit(0), "key", 8) == []
    assert {tuple(row) for row in spread_join(left, right, "key", "left").collect()} == {
        (None, 2, None), ("a", 1, "x"), ("b", 3, None)}
    assert spread_join(left, right, "key").collect() == [("a", 1, "x")]
    assert spread_join(left.limit(0), right, "key", "left").collect() == []
    with pytest.raises(ValueError):
        spread_join(left, right, "key", "full")
