"""CO2 across two registers against plain sums, and estimates against a line for each fuel."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyline.plans import batch

SCHEMA = "line_id long, make string, fuel string, mass_kg double, registrations long, co2 double"


def _fleet(seed, makes):
    rng = random.Random(seed)
    rows = [(i, rng.choice(makes), "DIESEL", 1500.0, rng.randrange(5), rng.uniform(80, 300))
            for i in range(200)]
    return rows + [(500, None, None, None, 9, 100.0), (501, makes[0], None, None, 9, None),
                   (502, makes[0], None, None, None, 100.0)]


def test_both_stored_registers_are_explained(spark, small_dir):
    rows = batch.co2_register_change(spark, small_dir).collect()
    averages = [sum(r[i] * r[j] for r in rows if r[j] is not None) / sum(r[i] for r in rows)
                for i, j in ((1, 3), (2, 4))]
    assert len(rows) > 3
    assert math.isclose(sum(r.own_effect + r.mix_effect for r in rows), averages[1] - averages[0],
                        rel_tol=1e-6)


def test_a_new_register_that_arrived_twice_explains_the_same(spark, small_dir, scratch):
    blocks = spark.read.parquet(f"{small_dir}/register_blocks.parquet")
    spark.read.parquet(f"{small_dir}/emission_lines.parquet").write.parquet(
        f"{scratch}/emission_lines.parquet")
    blocks.union(blocks.withColumn("block_id", F.col("block_id") + 1_000_000)).write.parquet(
        f"{scratch}/register_blocks.parquet")
    once, twice = ({r.make: r[1:] for r in batch.co2_register_change(spark, folder).collect()}
                   for folder in (small_dir, scratch))
    assert set(once) == set(twice)
    for make, figures in once.items():
        for got, wanted in zip(twice[make], figures):
            assert got == wanted or got == pytest.approx(wanted, rel=1e-9, abs=1e-9)
