"""Joins that spread the rows of busy keys over many tasks."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with fewer rows aren't worth splitting.
LEAST_ROWS = 10_000


def busy_keys(rows: DataFrame, key: str, tasks: int) -> list[tuple]:
    """Keys with more than half of an even share of ``rows``, and how many such halves they have.

    There are ``2 * tasks`` of them at most, however many keys there are. One pass over the
    key column finds them with a sketch.
    """
    most = 2 * tasks
    found = rows.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(`{key}`, {most}, {max(1000, 16 * most)})").alias("top")).first()
    least = max(LEAST_ROWS, found.total / most)
    return [(top["item"], ceil(top["count"] / least)) for top in found.top or []
            if top["count"] > least]


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
                counted: DataFrame | None = None) -> DataFrame:
    """``left`` joined to ``right`` (inner or left) by ``key``, its busy keys in many tasks.

    A hash join brings all rows of a key to one task. Adaptive execution may split it, but not
    where ``right`` is aggregated in the same stage. So the rows of a key with a large
    share of ``left`` are dealt into groups by a hash of their values, and the key's rows of
    ``right`` are repeated for each group. ``counted`` may name a cheaper table with ``left``'s
    keys to count, such as the one that it is derived from. Null keys match nothing; with
    ``how="left"`` they stay out of the join, where they would meet in one task.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"can't spread a join of kind {how}")
    spark = left.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = busy_keys(left if counted is None else counted, key, tasks)
    keyed = left.where(F.col(key).isNotNull())
    if busy:
        groups = F.broadcast(spark.createDataFrame(
            busy, f"`{key}` {right.schema[key].dataType.simpleString()}, _groups int"))
        group = F.coalesce(F.pmod(F.xxhash64(*left.columns), F.col("_groups")), F.lit(0))
        every = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_groups"), F.lit(1)) - 1))
        keyed = keyed.join(groups, key, "left").withColumn("_group", group.cast("int")).drop("_groups")
        right = right.join(groups, key, "left").withColumn("_group", every).drop("_groups")
        joined = keyed.join(right, [key, "_group"], how).drop("_group")
    else:
        joined = keyed.join(right, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(left.where(F.col(key).isNull()), allowMissingColumns=True)
