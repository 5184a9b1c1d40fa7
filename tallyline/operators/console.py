"""Lines typed for a console producer, turned into topic records.

Keyed topics expect ``key:value`` lines: the key is the text before the
first colon and the value the text after it, neither trimmed. A keyed line
without a colon cannot be published and is rejected. Unkeyed topics publish
the whole line as the value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions import has_separator, key_before_separator, value_after_separator
from tallyline.sources.batch_table import BatchTable

KEYED_TOPICS = ("messages", "trigrams")


def split_keyed_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """``entry_id, key, value, rejected`` treating every line as keyed."""
    line = F.col(col)
    return lines.select("entry_id",
                        key_before_separator(line).alias("key"),
                        value_after_separator(line).alias("value"),
                        (~F.coalesce(has_separator(line), F.lit(False))).alias("rejected"))


def console_records(lines: DataFrame, keyed_topics: Iterable[str] = KEYED_TOPICS) -> DataFrame:
    """``entry_id, topic, key, value, published`` for every console line."""
    keyed = F.col("topic").isin(list(keyed_topics))
    line = F.col("line")
    ok = F.coalesce(has_separator(line), F.lit(False))
    return lines.select(
        "entry_id", "topic",
        F.when(keyed, key_before_separator(line)).alias("key"),
        F.when(keyed, value_after_separator(line)).otherwise(line).alias("value"),
        F.when(keyed, ok).otherwise(F.lit(True)).alias("published"))


def publish_console_lines(lines: DataFrame, records_target: str, rejects_target: str,
                          portion: int = 0, keyed_topics: Iterable[str] = KEYED_TOPICS) -> DataFrame:
    """Append publishable records to ``records_target`` and rejects to ``rejects_target``.

    Both are :class:`BatchTable` s, to which a numbered ``portion`` of lines is added once: when
    a run is repeated, also after a failure between the two, nothing is published
    twice and nothing is left out.

    Each task holds a contiguous run of lines. Its records are sorted by topic,
    as the writer needs them, and in typing order within each topic, so every
    output file is in typing order. Rejects keep the original line. Returns every line's outcome
    (``console_records``).
    """
    spark = lines.sparkSession
    out = console_records(lines, keyed_topics)
    published = out.where("published").select("entry_id", "topic", "key", "value")
    BatchTable(spark, records_target, partition_by=("topic",)).add(
        published.repartitionByRange("entry_id").sortWithinPartitions("topic", "entry_id"), portion)
    keyed = F.col("topic").isin(list(keyed_topics))
    rejects = lines.where(keyed & ~F.coalesce(has_separator(F.col("line")), F.lit(False))) \
                   .select("entry_id", "topic", "line")
    BatchTable(spark, rejects_target).add(rejects, portion)
    return out
