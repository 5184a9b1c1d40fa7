"""Landing and reading sources on small files the test writes."""

from __future__ import annotations

import glob
import os
import threading

import pyarrow.parquet as pq
import pytest

from tallyline.operators.console import publish_console_lines

# Made-up register lines for the test, with letters outside Latin-1 and an empty line.
LINES = ["rec\tmake\tco2", "1\tŐRSÉG\t120", "", "2\tデータ\t 99 ", "3\tZ Z\t-"]


def _write_utf16(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write("".join(line + "\r\n" for line in lines).encode("utf-16-le"))


def test_text_register_in_file_order(spark, scratch):
    from tallyline.operators import register
    from tallyline.sources import first_text_lines, read_register_text

    os.makedirs(f"{scratch}/txt")
    lines = [f"{i}\tmake{i % 3}\t{i}" for i in range(50)] + ["", "\t\t"]
    with open(f"{scratch}/txt/reg.tsv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_register_text(spark, f"{scratch}/txt")
    assert [r["value"] for r in first_text_lines(raw, 3).collect()] == lines[:3]
    report = register.subset_report(raw, "make1", 2).first()
    assert (report["count_all"], report["count_match"]) == (50, 17)


def test_kafka_records_decode_to_text(spark):
    import datetime as dt

    from tallyline.sources import decode_kafka_records
    from tallyline.sources.tables import RECORD_COLUMNS

    raw = spark.createDataFrame(
        [(bytearray(b"ABC"), bytearray(" hi: déjà".encode()), "messages", 3, 42,
          dt.datetime(2026, 3, 2, 8, 0, 1), 0),
         (None, bytearray(b"a b"), "words", 0, 7, dt.datetime(2026, 3, 2, 8, 0, 2), 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset LONG, "
        "timestamp TIMESTAMP, timestampType INT")
    rows = decode_kafka_records(raw).collect()
    assert decode_kafka_records(raw).columns == RECORD_COLUMNS
    assert (rows[0]["key"], rows[0]["value"], rows[0]["offset"]) == ("ABC", " hi: déjà", 42)
    assert rows[1]["key"] is None and rows[1]["value"] == "a b"


def test_publish_to_table_lands_one_folder_per_topic(spark, scratch):
    from tallyline.sources import publish_to_table

    df = spark.createDataFrame([("k", "v", "messages"), (None, "w", "words")],
                               "key STRING, value STRING, topic STRING")
    publish_to_table(df, f"{scratch}/topics")
    assert {"topic=messages", "topic=words"} <= set(os.listdir(f"{scratch}/topics"))
    back = spark.read.parquet(f"{scratch}/topics")
    assert sorted((r["topic"], r["value"]) for r in back.collect()) == [("messages", "v"), ("words", "w")]


def test_published_records_stay_in_typing_order(uncoalesced, scratch):
    lines = uncoalesced.range(0, 3000, 1, 7).selectExpr(
        "id AS entry_id", "element_at(array('messages', 'words'), int(id % 2) + 1) AS topic",
        "concat('k:', id) AS line").repartition(5)
    publish_console_lines(lines, f"{scratch}/records", f"{scratch}/rejects").count()
    files = glob.glob(f"{scratch}/records/*/*/*.parquet")
    assert len(files) > 2
    for file in files:
        ids = pq.read_table(file, columns=["entry_id"], partitioning=None)["entry_id"].to_pylist()
        assert ids == sorted(ids)
