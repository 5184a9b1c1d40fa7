"""The subset report kept up to date over a stream of register lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyline.operators.register import DEFAULT_FIELD, subset_report


def running_subset_report(lines: DataFrame, keyword: str,
                          index: int = DEFAULT_FIELD) -> DataFrame:
    """The four report figures over every line read so far.

    A global streaming aggregate: the state store keeps the running counts
    and sums (a handful of numbers), and each micro-batch emits the updated
    row. Every input row counts once per checkpoint, so the final row equals
    the batch report over the same lines.
    """
    return subset_report(lines, keyword, index)
