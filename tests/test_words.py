"""Word windows on the small words sequence, and the window-sum law."""

from __future__ import annotations

import datetime as dt

from tallyline.operators import words
from tallyline.sources.tables import RECORD_SCHEMA

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _records(spark, rows):
    data = [(None, v, "words", 0, i, BASE + dt.timedelta(seconds=t), 0)
            for i, (t, v) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


SEQUENCE = [(1, "a b c"), (4, "d e "), (5, "f  g"), (12, ""), (41, "   ")]
EXPECTED = {5: 5, 10: 8, 15: 9, 20: 9, 25: 4, 30: 1, 45: 0, 50: 0, 55: 0, 60: 0}


def _by_end(df):
    return {int((r["window_end"].replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()): r
            for r in df.collect()}


def test_window_totals(spark):
    got = _by_end(words.word_window_totals(_records(spark, SEQUENCE)))
    assert {k: r["words"] for k, r in got.items()} == EXPECTED


def test_token_lists_in_order_and_sizes_match(spark):
    recs = _records(spark, SEQUENCE)
    recs = recs.unionByName(_records(spark, SEQUENCE[:1]))   # a redelivered copy of offset 0
    lists = _by_end(words.window_token_lists(recs))
    assert lists[10]["tokens"] == ["a", "b", "c", "d", "e", "f", "", "g"]
    totals = _by_end(words.word_window_totals(recs))
    assert {k: len(r["tokens"]) for k, r in lists.items()} == {k: r["words"] for k, r in totals.items()}


def test_window_sum_law(spark):
    rows = [(t * 0.7, "x " * (t % 5)) for t in range(200)]
    totals = words.word_window_totals(_records(spark, rows), 20, 5).collect()
    per_record = sum((t % 5) or 1 for t in range(200))   # empty text is one word
    assert sum(r["words"] for r in totals) == 4 * per_record


def test_uneven_length_and_slide(spark):
    rows = [(t, "a") for t in (0, 3, 7, 11)]
    got = _by_end(words.word_window_totals(_records(spark, rows), 6, 4))
    # windows [4k, 4k + 6): k=-1 [-4,2) holds t=0; k=0 [0,6) holds 0,3; k=1 [4,10) holds 7;
    # k=2 [8,14) holds 11; k=3 [12,18) is empty
    assert {k: r["words"] for k, r in got.items()} == {2: 1, 6: 2, 10: 1, 14: 1}


def test_record_word_counts_null_and_copies(spark):
    recs = _records(spark, [(1, None), (2, "a b")])
    recs = recs.unionByName(_records(spark, [(1, None)]))
    got = {r["offset"]: r["words"] for r in words.record_word_counts(recs).collect()}
    assert got == {0: None, 1: 2}
