"""Register reports on a small built register with the awkward cases."""

from __future__ import annotations

import pytest

from tallyline.operators import register


def _line(f0, f21=None, f1="x"):
    fields = ["x"] * 22
    fields[0], fields[1] = f0, f1
    fields[21] = f21
    return "\t".join(fields)


LINES = [
    _line("make", "measure"),            # header: counted, no number
    _line("PEUGEOT", "120"),
    _line("PEUGEOT", " 130.5 "),         # padded number
    _line("FORD", "200"),
    _line("PEUGEOT", ""),                # empty field
    _line("PEUGEOT", "n/a"),
    "PEUGEOT\t1",                         # short line
    _line("peugeot", "100"),             # lower case does not match
    _line("FIAT", "1.1e2", "EX-PEUGEOT"),  # keyword inside another field
    "",                                   # blank
    "\t\t",                               # blank
    "\x00\x00 \x00",                      # only NULs and a space: blank
]


@pytest.fixture()
def raw(spark):
    rows = [(i, "f.tsv", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING")


def test_subset_report(raw):
    r = register.subset_report(raw, "PEUGEOT").first()
    assert (r["count_all"], r["count_match"]) == (9, 6)
    assert r["avg_match"] == pytest.approx(360.5 / 3)
    assert r["avg_all"] == pytest.approx(132.1)


def test_field_sum_and_values(raw):
    r = register.field_sum(raw, "PEUGEOT").first()
    assert (r["sum_all"], r["n_all"], r["sum_match"], r["n_match"]) == (660.5, 5, 360.5, 3)
    assert sorted(x["x"] for x in register.parsed_field_values(raw).collect()) == \
        [100.0, 110.0, 120.0, 130.5, 200.0]


def test_rejects_and_values_cover_every_nonblank_line(raw):
    rejects = {r["line_id"]: (r["reason"], r["field"]) for r in register.parse_rejects(raw).collect()}
    values = {r["line_id"] for r in register.parsed_field_values(raw).collect()}
    nonblank = {r["line_id"] for r in register.nonblank_lines(raw).collect()}
    assert rejects == {0: ("unparsed", "measure"), 4: ("unparsed", ""), 5: ("unparsed", "n/a"),
                       6: ("short", None)}
    assert values | set(rejects) == nonblank and not values & set(rejects)


def test_report_lines_read_back(raw):
    rows = register.report_lines(register.subset_report(raw, "PEUGEOT")).collect()
    assert [r["label"] for r in rows] == ["count_all", "count_match", "avg_match", "avg_all"]
    for r in rows:
        label, text = r["line"].split(": ")
        assert label == r["label"] and float(text) == r["figure"]


def test_report_without_numbers_has_null_means(spark):
    raw = spark.createDataFrame([(0, "f", 1, "a\tb")], "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING")
    r = register.subset_report(raw, "a").first()
    assert (r["count_all"], r["count_match"], r["avg_match"], r["avg_all"]) == (1, 1, None, None)
    lines = register.report_lines(register.subset_report(raw, "a")).collect()
    assert lines[2]["line"] == "avg_match: null"


def test_keyword_reports(raw):
    rows = {r["keyword"]: r for r in
            register.keyword_reports(raw, ["PEUGEOT", "FORD", "PEUGEOT", "NOPE"]).collect()}
    assert set(rows) == {"PEUGEOT", "FORD", "NOPE"}
    assert (rows["PEUGEOT"]["count_match"], rows["PEUGEOT"]["value_count"]) == (6, 3)
    assert rows["NOPE"]["count_match"] == 0 and rows["NOPE"]["avg_match"] is None
    assert all(r["count_all"] == 9 for r in rows.values())


def test_make_report_and_busiest_make(spark, raw):
    rows = {r["make"]: (r["line_count"], r["value_count"]) for r in register.make_report(raw).collect()}
    assert rows["x"] == (8, 5)          # field 3 of every full line is "x"
    assert rows[None] == (1, 0)         # the short line
    assert register.busiest_make(raw) == "x"


def test_preview_in_file_order(raw):
    ids = [r["line_id"] for r in register.subset_preview(raw, 3).collect()]
    assert sorted(ids) == [0, 1, 2]


def test_value_counts(spark):
    values = [0, 1, 1] + [0, 1] * 13
    df = spark.createDataFrame([(i, n) for i, n in enumerate(values)], "reading_id BIGINT, n INT")
    r = register.value_counts(df).first()
    assert (r["ones"], r["zeros"], r["total"]) == (15, 14, 29)


@pytest.mark.parametrize("n", [3, 23, 24, 60])
def test_keyword_reports_hold_for_lists_of_any_length(spark, raw, n):
    keywords = ["", "PEUGEOT", "EOT", *[f"none-{i}" for i in range(n - 3)]]
    rows = {r["keyword"]: r for r in register.keyword_reports(raw, keywords).collect()}
    assert set(rows) == set(keywords)
    assert rows[""]["count_match"] == rows[""]["count_all"] > rows["PEUGEOT"]["count_match"]
    for keyword in keywords:
        want = register.subset_report(raw, keyword).first()
        assert (rows[keyword]["count_match"], rows[keyword]["avg_match"]) == \
            (want["count_match"], want["avg_match"])
