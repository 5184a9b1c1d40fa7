"""Column functions against the JDK behaviour they follow, on small built rows."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.functions import (delimited_field, has_visible_char, java_double,
                                 key_before_separator, space_tokens, space_word_count,
                                 strip_nul, value_after_separator)
from tallyline.functions.feed import utc_date_text


def _one_col(spark, values, col_type="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {col_type}")


NUMBER_CASES = {
    " 120 ": 120.0, "1e2": 100.0, ".5": 0.5, "5.": 5.0, "+1": 1.0, "-223": -223.0,
    "12d": 12.0, "12F": 12.0, "0x1p3": 8.0, "1.2e2": 120.0, "0e0": 0.0, "\t12\t": 12.0,
    "": None, "abc": None, "1,5": None, "n/a": None, "-": None, "1 234": None,
    "nan": None, "inf": None, "infinity": None, "1_000": None, "Infinityd": None, "e1": None,
    ".": None, " 120": None,
}


def test_java_double_cases(spark):
    df = _one_col(spark, list(NUMBER_CASES)).select("v", java_double("v").alias("x"))
    got = {r["v"]: r["x"] for r in df.collect()}
    for text, want in NUMBER_CASES.items():
        assert got[text] == want, (text, got[text], want)


def test_java_double_special_values(spark):
    df = _one_col(spark, ["NaN", "Infinity", "-Infinity", "+NaN"]).select(java_double("v").alias("x"))
    xs = [r["x"] for r in df.collect()]
    assert xs[0] != xs[0] and xs[3] != xs[3]
    assert xs[1] == float("inf") and xs[2] == float("-inf")


number_text = st.text(alphabet="0123456789+-.eEdDfFxXpP aAnNiIty,_\t", max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=80))
def test_java_double_agrees_with_the_jvm(spark, texts):
    parse = spark.sparkContext._jvm.java.lang.Double.parseDouble
    expected = []
    for t in texts:
        try:
            expected.append(float(parse(t)))
        except Exception:
            expected.append(None)
    rows = _one_col(spark, texts).select(java_double("v").alias("x")).collect()
    for t, want, row in zip(texts, expected, rows):
        got = row["x"]
        if want is not None and want != want:
            assert got is not None and got != got, t
        else:
            assert got == want, (t, got, want)


word_text = st.text(alphabet="a \t\n ", max_size=7)


@settings(max_examples=40, deadline=None)
@given(st.lists(word_text, min_size=1, max_size=80))
def test_space_split_agrees_with_the_jvm(spark, texts):
    jvm = spark.sparkContext._jvm
    rows = (_one_col(spark, texts)
            .select(space_tokens("v").alias("t"), space_word_count("v").alias("n")).collect())
    for text, row in zip(texts, rows):
        want = list(jvm.java.util.regex.Pattern.compile(" ").split(text))
        assert row["t"] == want, (text, row["t"], want)
        assert row["n"] == len(want)


def test_word_count_examples(spark):
    cases = {"a b c": 3, "a  b": 3, " a": 2, "a b ": 2, "": 1, "   ": 0, "a\tb": 1, "a\nb": 1,
             "a b": 1, None: None}
    rows = _one_col(spark, list(cases)).select("v", space_word_count("v").alias("n")).collect()
    assert {r["v"]: r["n"] for r in rows} == cases


def test_blank_and_nul_rules(spark):
    values = ["", "   ", "\t\t", "\x00\x00", "\x01 \x1f", " ", "x", " a ", "\x00a"]
    rows = _one_col(spark, values).select(
        "v", has_visible_char("v").alias("vis"), strip_nul("v").alias("clean")).collect()
    got = {r["v"]: (r["vis"], r["clean"]) for r in rows}
    assert [got[v][0] for v in values] == [False, False, False, False, False, True, True, True, True]
    assert got["\x00a"][1] == "a" and got["\x00\x00"][1] == ""


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab\t", max_size=8), min_size=1, max_size=30),
       st.integers(min_value=0, max_value=4))
def test_delimited_field_agrees_with_java_split(spark, lines, index):
    jvm = spark.sparkContext._jvm
    rows = _one_col(spark, lines).select(delimited_field("v", index).alias("f")).collect()
    for line, row in zip(lines, rows):
        pieces = list(jvm.java.util.regex.Pattern.compile("\t").split(line, -1))
        want = pieces[index] if index < len(pieces) else None
        assert row["f"] == want, (line, index, row["f"], want)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=string.ascii_letters[:3] + ": \r", max_size=8),
                min_size=1, max_size=30))
def test_key_value_split_rebuilds_the_line(spark, lines):
    rows = (_one_col(spark, lines)
            .select("v", key_before_separator("v").alias("k"),
                    value_after_separator("v").alias("val")).collect())
    for r in rows:
        if ":" in r["v"]:
            assert r["k"] + ":" + r["val"] == r["v"] and ":" not in r["k"]
        else:
            assert r["k"] is None and r["val"] is None


def test_date_text_matches_java_date_layout(spark):
    df = spark.createDataFrame([("2026-03-02 08:00:12.345",)], "s string")
    row = df.select(utc_date_text(F.to_timestamp("s")).alias("d")).first()
    assert row["d"] == "Mon Mar 02 08:00:12 UTC 2026"


def test_date_text_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Kolkata", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(1772438412345000,), (-1,), (0,)], "us BIGINT")
            got = [r["d"] for r in df.select(utc_date_text(F.timestamp_micros("us")).alias("d")).collect()]
            assert got == ["Mon Mar 02 08:00:12 UTC 2026", "Wed Dec 31 23:59:59 UTC 1969",
                           "Thu Jan 01 00:00:00 UTC 1970"], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
