"""Reports over a raw register of tab-separated text lines.

A register line is cleaned by removing NUL characters; a cleaned line with
no character above U+0020 is blank and left out. Every other line counts,
header lines and repeated lines included. The measured figure is one
zero-based tab field (21 by default, CO2 in g/km) read with Java's number
rules: a line contributes a number only when that field parses.

All reports are single-pass aggregates: Spark computes partial results in
each task and merges them after one small shuffle, so one make or file
holding a large share of the lines costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions import (delimited_field, has_visible_char, java_double,
                                 strip_nul, trim_control)

DEFAULT_FIELD = 21
MAKE_FIELD = 3


def clean_lines(raw: DataFrame, keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """``keep`` columns plus ``line``: the value with NUL characters removed."""
    return raw.select(*keep, strip_nul(F.col("value")).alias("line"))


def nonblank(lines: DataFrame, col: str = "line") -> DataFrame:
    """Rows whose text has a character above U+0020."""
    return lines.where(has_visible_char(F.col(col)))


def nonblank_lines(raw: DataFrame) -> DataFrame:
    """Raw register rows that are not blank, unchanged: ``line_id, value``.

    The test runs on the raw value; NULs count as blank characters.
    """
    return nonblank(raw.select("line_id", "value"), "value")


def keyword_lines(raw: DataFrame, keyword: str) -> DataFrame:
    """Cleaned lines containing ``keyword`` anywhere, case-sensitively."""
    return clean_lines(raw).where(F.col("line").contains(keyword))


def field_at_index(raw: DataFrame, index: int = DEFAULT_FIELD) -> DataFrame:
    """Field ``index`` of every cleaned line, blank lines included.

    Null when the line has too few fields; the text is not trimmed.
    """
    return clean_lines(raw).select("line_id", delimited_field("line", index).alias("field"))


def with_measure(lines: DataFrame, index: int = DEFAULT_FIELD) -> DataFrame:
    """Add ``field`` (raw text of field ``index``) and ``x`` (its number or null)."""
    return (lines.withColumn("field", delimited_field("line", index))
                 .withColumn("x", java_double(F.col("field"))))


def measured_lines(raw: DataFrame, index: int = DEFAULT_FIELD,
                   keep: Iterable[str] = ("line_id",)) -> DataFrame:
    """Non-blank cleaned lines with their field text and number."""
    return with_measure(nonblank(clean_lines(raw, keep)), index)


def parsed_field_values(raw: DataFrame, index: int = DEFAULT_FIELD) -> DataFrame:
    """``line_id, x`` for every non-blank line whose field parses."""
    return measured_lines(raw, index).where(F.col("x").isNotNull()).select("line_id", "x")


def parse_rejects(raw: DataFrame, index: int = DEFAULT_FIELD) -> DataFrame:
    """Non-blank lines without a number, with the reason.

    ``short`` when the line has too few fields, ``unparsed`` when the field
    is there but is not a number (headers included).
    """
    return (measured_lines(raw, index)
            .where(F.col("x").isNull())
            .select("line_id",
                    F.when(F.col("field").isNull(), F.lit("short"))
                     .otherwise(F.lit("unparsed")).alias("reason"),
                    "field"))


def _report_columns(match: Column) -> list[Column]:
    x = F.col("x")
    return [F.count(F.lit(1)).alias("count_all"),
            F.count_if(match).alias("count_match"),
            F.avg(F.when(match, x)).alias("avg_match"),
            F.avg(x).alias("avg_all")]


def subset_report(raw: DataFrame, keyword: str, index: int = DEFAULT_FIELD) -> DataFrame:
    """One row: ``count_all, count_match, avg_match, avg_all``.

    Counts are of non-blank lines; means are over the lines whose field
    parses (null when none does). The overall figures include the subset.
    """
    lines = measured_lines(raw, index, keep=())
    return lines.agg(*_report_columns(F.col("line").contains(keyword)))


def field_sum(raw: DataFrame, keyword: str, index: int = DEFAULT_FIELD) -> DataFrame:
    """One row: ``sum_all, n_all, sum_match, n_match`` of the parsed numbers."""
    lines = measured_lines(raw, index, keep=())
    match = F.col("line").contains(keyword)
    x = F.col("x")
    return lines.agg(
        F.coalesce(F.sum(x), F.lit(0.0)).alias("sum_all"),
        F.count(x).alias("n_all"),
        F.coalesce(F.sum(F.when(match, x)), F.lit(0.0)).alias("sum_match"),
        F.count(F.when(match, x)).alias("n_match"))


REPORT_LABELS = ["count_all", "count_match", "avg_match", "avg_all"]


def report_lines(report: DataFrame) -> DataFrame:
    """Turn the one-row subset report into labelled lines.

    One row per figure: ``label``, ``figure`` as a double and ``line`` =
    ``label: figure``. Counts print as whole numbers and means as the
    shortest text that reads back as the same double; a null prints
    ``null``.
    """
    stacked = report.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"),
                 F.col(label).cast("double").alias("figure"),
                 (F.col(label).cast("string") if label.startswith("count")
                  else F.col(label).cast("double").cast("string")).alias("text"))
        for label in REPORT_LABELS])).alias("r"))
    return stacked.select(
        F.col("r.label").alias("label"),
        F.col("r.figure").alias("figure"),
        F.concat(F.col("r.label"), F.lit(": "),
                 F.coalesce(F.col("r.text"), F.lit("null"))).alias("line"))


def _keyword_hits(lines: DataFrame, words: list[str]) -> DataFrame:
    """``x, kw_index`` rows: one per line (index -1) and one per keyword it contains.

    Every keyword is tested with ``contains`` inside the scan (JVM, code
    generated, no lambdas); cost grows with the number of keywords times
    line length.
    """
    line = F.col("line")
    hits = F.array(F.lit(-1), *[F.when(line.contains(k), F.lit(i)) for i, k in enumerate(words)])
    return (lines.select("x", F.explode(hits).alias("kw_index"))
                 .where(F.col("kw_index").isNotNull()))


def keyword_reports(raw: DataFrame, keywords: Iterable[str],
                    index: int = DEFAULT_FIELD) -> DataFrame:
    """The subset report for many keywords in one pass over the register.

    One row per distinct keyword: ``keyword, count_match, value_count,
    avg_match, count_all, avg_all``. Each line is tested against the keyword
    list inside the scan (a line may match several keywords); the matches are
    exploded and aggregated per keyword with map-side combining, and the
    whole-register figures come from the same pass. Keywords that match
    nothing still get a row.
    """
    words = list(dict.fromkeys(k for k in keywords if k is not None))
    if not words:
        raise ValueError("keyword_reports needs at least one keyword")
    spark = raw.sparkSession
    lines = measured_lines(raw, index, keep=())
    per_index = _keyword_hits(lines, words).groupBy("kw_index").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("x").alias("n_values"),
        F.avg("x").alias("mean"))
    keyword_table = spark.createDataFrame(
        [(i, k) for i, k in enumerate(words)] + [(-1, None)], "kw_index INT, keyword STRING")
    # The keyword table is as long as the caller's list, so broadcasting it is bounded.
    joined = F.broadcast(keyword_table).join(per_index, "kw_index", "left")
    # The whole-register figures sit on the "-1" row; spread them over the
    # K + 1 aggregated rows with a window (those rows fit in one task).
    everything = Window.partitionBy()
    whole_count = F.max(F.when(F.col("kw_index") == -1, F.col("n_lines"))).over(everything)
    whole_mean = F.max(F.when(F.col("kw_index") == -1, F.col("mean"))).over(everything)
    return (joined
            .select("kw_index", "keyword", "n_lines", "n_values", "mean",
                    whole_count.alias("whole_count"), whole_mean.alias("avg_all"))
            .where(F.col("kw_index") >= 0)
            .select("keyword",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("count_match"),
                    F.coalesce("n_values", F.lit(0)).cast("bigint").alias("value_count"),
                    F.col("mean").alias("avg_match"),
                    F.coalesce("whole_count", F.lit(0)).cast("bigint").alias("count_all"),
                    "avg_all"))


def make_of(line: Column | str) -> Column:
    """Field 3 (the make) with characters up to U+0020 trimmed; null for short lines."""
    return trim_control(delimited_field(line, MAKE_FIELD))


def make_report(raw: DataFrame, index: int = DEFAULT_FIELD) -> DataFrame:
    """Per make (field 3, trimmed, case kept): line and value counts and the mean."""
    lines = measured_lines(raw, index, keep=())
    return (lines.groupBy(make_of("line").alias("make"))
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.count("x").alias("value_count"),
                      F.avg("x").alias("avg_value")))


def report_by_file(raw: DataFrame, keyword: str, index: int = DEFAULT_FIELD) -> DataFrame:
    """The subset report computed within each source file."""
    lines = measured_lines(raw, index, keep=("file_name",))
    return lines.groupBy("file_name").agg(*_report_columns(F.col("line").contains(keyword)))


def subset_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` non-blank cleaned lines in file order (by ``line_id``).

    Planned as a per-task top-n followed by a merge of those few rows.
    """
    return nonblank(clean_lines(raw)).orderBy("line_id").limit(n)


def busiest_make(raw: DataFrame) -> str | None:
    """The make (field 3, exact text) with the most non-blank lines.

    Ties go to the alphabetically first make. Only the single winning value
    comes back to the driver.
    """
    lines = nonblank(clean_lines(raw, keep=()))
    top = (lines.select(delimited_field("line", MAKE_FIELD).alias("make"))
                .where(F.col("make").isNotNull() & has_visible_char(F.col("make")))
                .groupBy("make").count()
                .orderBy(F.desc("count"), F.asc("make"))
                .limit(1).collect())
    return top[0]["make"] if top else None


def distinct_upper_makes(raw: DataFrame, most: int = 10_000) -> list[str]:
    """Distinct makes (field 3, trimmed) written in upper case, sorted.

    Meant as the keyword list of :func:`keyword_reports`. A register with more
    than ``most`` of them has another field there, which is an error.
    """
    makes = (nonblank(clean_lines(raw, keep=()))
             .select(make_of("line").alias("make"))
             .where(has_visible_char(F.col("make")) & (F.col("make") == F.upper("make")))
             .distinct().limit(most + 1).collect())
    if len(makes) > most:
        raise ValueError(f"over {most} makes; name the keywords to report on")
    return sorted(row["make"] for row in makes)


def value_counts(values: DataFrame, col: str = "n") -> DataFrame:
    """One row: ``ones, zeros, total`` over an integer column."""
    n = F.col(col)
    return values.agg(F.count_if(n == 1).alias("ones"),
                      F.count_if(n == 0).alias("zeros"),
                      F.count(F.lit(1)).alias("total"))
