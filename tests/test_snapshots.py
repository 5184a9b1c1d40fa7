"""The names stream's state after an earlier micro-batch, against the records arrived by then."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyline.operators.names import current_names
from tallyline.operators.quality import late_records
from tallyline.plans import streams
from tallyline.sources.tables import read_records


def test_snapshot_holds_what_had_arrived(spark, sf_dir, scratch):
    arrived = late_records(read_records(spark, sf_dir, "name_records")).withColumn(
        "hour", F.floor((F.unix_micros("timestamp") + F.col("lateness_us")) / 3_600_000_000)).cache()
    hours = sorted(row.hour for row in arrived.select("hour").distinct().collect())
    found = streams.name_state_snapshot(spark, sf_dir, scratch, batch_id=2).select("key", "name")
    expected = current_names(arrived.where(F.col("hour") <= hours[2]))
    assert sorted(found.collect()) == sorted(expected.collect())
    assert found.exceptAll(current_names(arrived)).count() > 0  # names that were replaced later
