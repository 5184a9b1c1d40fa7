"""Streaming jobs end with the same results as their batch forms."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same, duck_rows
from tallyline.plans import batch, streams
from tallyline.plans.reference_sql import reference_sql

SQL = reference_sql()


def _check(df, sf_dir, name):
    cols, expected = duck_rows(sf_dir, SQL[name])
    assert_same(df.columns, df.collect(), cols, expected)


def test_sliding_word_total_matches_sql(spark, sf_dir, scratch):
    _check(streams.sliding_word_total(spark, sf_dir, scratch), sf_dir, "sliding_word_total")


def test_name_state_matches_sql(spark, sf_dir, scratch):
    _check(streams.name_state(spark, sf_dir, scratch), sf_dir, "name_state")


def test_archive_matches_sql(spark, sf_dir, scratch):
    _check(streams.archive_topic_records(spark, sf_dir, scratch), sf_dir, "archive_topic_records")


def test_message_feed_equals_history_enrich(spark, sf_dir, scratch):
    fed = streams.message_feed(spark, sf_dir, scratch)
    hist = batch.history_enrich(spark, sf_dir)
    cols = ["partition", "offset", "uid", "msg", "name"]
    a = fed.select(*cols)
    b = hist.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Every line starts with the bracketed processing date and ends with the message.
    bad = fed.where(~F.col("line").startswith("[") |
                    ~F.col("line").endswith(F.coalesce("msg", F.lit("null"))))
    assert bad.count() == 0


def test_preview_has_at_most_ten_rows_per_batch(spark, sf_dir, scratch):
    preview = streams.name_update_preview(spark, sf_dir, scratch)
    per_batch = preview.groupBy("batch_id").count().collect()
    assert per_batch and all(r["count"] <= 10 for r in per_batch)
