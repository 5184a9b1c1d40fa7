"""Connected components of a link table that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that it reaches: columns id and component.

    ``links`` has two id columns of type long, in any order and repeated or not.
    Links to itself and links with a null end are left out. Alternating stars:
    every id passes its smallest neighbour on to its larger neighbours, then to
    its smaller ones, until nothing changes, which takes about as many rounds as
    the logarithm of the longest chain. Every round is written to the shared
    work folder, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    one, two = (F.col(name) for name in links.columns[:2])
    edges = (links.select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
             .filter(one.isNotNull() & two.isNotNull() & (one != two)))
    before, turn = None, 0
    while True:
        path = f"{folder}/{turn}"
        edges.distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before, turn = state, turn + 1
        edges = _to_smaller(_to_larger(edges))


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the least of the id and its neighbours."""
    ends = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(
        edges.select("low", "high"))
    least = ends.groupBy("id").agg(F.least(F.min("other"), "id").alias("least"))
    return (ends.filter("other > id").join(least, "id")
            .select(F.col("other").alias("high"), F.col("least").alias("low")))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the least of these neighbours."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (edges.join(least, "high").filter("low > least").select("low", "least")
            .union(least).toDF("high", "low"))
