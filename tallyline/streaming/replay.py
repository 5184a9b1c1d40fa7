"""Stored records run through a stream in the order in which they once arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.quality import late_records
from tallyline.sources.files import names_in, storage

PERIOD_S = 3600.0


def replay_by_arrival(records: DataFrame, folder: str, start_query: Callable[[str], StreamingQuery],
                      period_s: float = PERIOD_S) -> None:
    """Let a stream read topic records by arrival, a micro-batch for each ``period_s`` seconds.

    Copies of a record arrive once. Within a topic partition offsets follow arrival. So a record arrived when its
    partition had reached the newest time up to its offset. One job writes all periods
    below ``folder``. Each is then moved, whole, to where the query reads, and the next
    one waits until it has been processed. The micro-batches thus don't depend on how
    many files a period has. ``start_query`` gets the path to read from and starts a
    query that runs until it is stopped.
    """
    spark = records.sparkSession
    arrival = F.unix_micros("timestamp") + F.col("lateness_us")
    period = F.floor(arrival / (period_s * 1_000_000)).alias("period")
    (late_records(records).select("*", period).drop("lateness_us", "landed")
     .hint("rebalance", "period").write.partitionBy("period").parquet(f"{folder}/waiting"))
    periods = sorted((name for name in names_in(spark, f"{folder}/waiting") if "=" in name),
                     key=lambda name: int(name.split("=")[1]))
    files, landed = storage(spark, f"{folder}/landed")
    files.mkdirs(landed)
    query = None
    try:
        for name in periods:
            _, waiting = storage(spark, f"{folder}/waiting/{name}")
            _, arrived = storage(spark, f"{folder}/landed/{name}")
            if not files.rename(waiting, arrived):
                raise OSError(f"could not move {waiting} to {arrived}")
            query = query or start_query(f"{folder}/landed/*")
            query.processAllAvailable()
    finally:
        if query:
            query.stop()
