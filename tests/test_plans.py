"""Physical plans: pruned scans, one pass for reports, no Python or cartesian nodes."""

from __future__ import annotations

import re

import pytest

from tallyline.plans import batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "PythonMapInArrow", "FlatMapGroupsInPandas", "AggregateInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs whose plans are inspected before running (jobs that write tables are left out).
PLANNED_JOBS = ["value_counts", "nonblank_lines", "keyword_lines", "field_at_index",
                "parsed_field_values", "field_sum", "subset_report", "report_lines",
                "subset_preview", "make_report", "report_by_file", "record_word_counts",
                "word_window_totals", "window_token_lists", "latest_names", "name_changelog",
                "names_as_of", "name_validity_intervals", "history_enrich", "asof_enrich",
                "left_join_latest", "feed_lines", "split_keyed_lines", "topic_partition_health",
                "register_line_quality", "sender_hourly_activity"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_and_no_pairs_in_batch_plans(spark, sf_dir, name):
    plan = _plan(getattr(batch, name)(spark, sf_dir))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in plan], name


def test_subset_report_scans_once_and_reads_one_column(spark, sf_dir):
    text = _formatted(batch.subset_report(spark, sf_dir))
    assert len(re.findall(r"Scan parquet", text.split("\n\n")[0])) == 1
    assert "ReadSchema: struct<value:string>" in text
    assert len(re.findall(r"\bExchange\b", text.split("\n\n")[0])) == 1


def test_value_counts_reads_only_the_flag(spark, sf_dir):
    text = _formatted(batch.value_counts(spark, sf_dir))
    assert "ReadSchema: struct<n:int>" in text


def test_enrichment_grid_reads_only_keys_and_times(spark, sf_dir):
    text = _formatted(batch.history_enrich(spark, sf_dir))
    assert "ReadSchema: struct<key:string,timestamp:timestamp>" in text
