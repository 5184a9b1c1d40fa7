"""Records of a stream let through once each, by the ranges of offsets seen so far."""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

#: So many bits of an offset count within a state row: a million offsets share one, and a
#: topic partition's backlog is spread over several tasks.
BLOCK_BITS = 20
#: Marks, in a column's metadata, the one that a stream's watermark is on.
WATERMARK = "spark.watermarkDelayMs"


def _merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges in order, those that touch made into one."""
    order = np.argsort(first)
    first, last = first[order], last[order]
    apart = np.flatnonzero(np.r_[True, first[1:] > last[:-1] + 1][:len(first)])
    return first[apart], last[np.r_[apart[1:], len(first)] - 1] if len(apart) else last


def first_deliveries(records: DataFrame) -> DataFrame:
    """The records of a stream whose ``(topic, partition, offset)`` hasn't come before.

    State is a list of offset ranges for each million offsets of a topic partition. It
    grows with the gaps between offsets, not with the records. All columns of
    ``records`` pass through Python, so select what is needed. Added is
    ``watermark_ms``, the stream's watermark as the record came (0 at first), if
    ``records`` has one.
    """
    has_watermark = any(WATERMARK in field.metadata for field in records.schema)
    # Times go as numbers, which no time zone changes on the way.
    times = [field.name for field in records.schema
             if isinstance(field.dataType, TimestampType) and WATERMARK not in field.metadata]
    records = records.withColumns({name: F.unix_micros(name) for name in times})
    columns = records.columns
    schema = StructType([*[StructField(field.name, field.dataType) for field in records.schema],
                         *([StructField("watermark_ms", LongType())] if has_watermark else [])])

    def keep_new(_: tuple, pages: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Spark puts empty frames beside full ones as it packs the results, and pandas warns.
        warnings.filterwarnings("ignore", "The behavior of DataFrame concatenation", FutureWarning)
        first, last = (np.array(edge, np.int64) for edge in (state.get if state.exists else ([], [])))
        for page in pages:
            offsets = page["offset"].to_numpy()
            at = np.searchsorted(first, offsets, "right") - 1
            seen = at >= 0
            seen[seen] = offsets[seen] <= last[at[seen]]
            new = page.loc[~seen & ~page["offset"].duplicated().to_numpy(), columns]
            first, last = _merged(np.r_[first, new["offset"]], np.r_[last, new["offset"]])
            if has_watermark:
                new = new.assign(watermark_ms=state.getCurrentWatermarkMs())
            if len(new):
                yield new
        state.update((first.tolist(), last.tolist()))

    blocks = records.withColumn("offset_block", F.shiftright("offset", BLOCK_BITS))
    first_ones = blocks.groupBy("topic", "partition", "offset_block").applyInPandasWithState(
        keep_new, schema, "first array<long>, last array<long>", "append",
        GroupStateTimeout.NoTimeout)
    return first_ones.withColumns({name: F.timestamp_micros(name) for name in times})
