"""Periodic runs against a plain search, on made-up texts that repeat themselves."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tallyline.llm.periodic_runs import collapse_runs


def _plain(words, min_length, min_repeats):
    """Every run by trying each period at each word."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - first
            if end > first and length >= max(min_length, min_repeats * period):
                found.setdefault((first, length), period)
            first = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _left(words, runs):
    gone = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in gone]


def test_runs_equal_a_plain_search(documents):
    rng = random.Random(5)
    texts = []
    for _ in range(400):
        words = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(70))]
        first, period = rng.randrange(60), rng.randint(1, 9)
        texts.append([word if i < first else words[first + (i - first) % period]
                      for i, word in enumerate(words)])
    docs = documents([" ".join(words) for words in texts])
    for min_length, min_repeats in ((6, 4), (4, 2)):
        for row in collapse_runs(docs, min_length, min_repeats).collect():
            words = texts[row.row.doc_id]
            runs = _plain(words, min_length, min_repeats)
            assert [(r.start, r.period, r.length) for r in row.runs] == runs
            left = _left(words, runs)
            assert row.collapsed_text.split() == left
            assert (row.n_words, row.n_dropped) == (len(words), len(words) - len(left))


def test_other_texts_are_left_as_they_are(documents):
    texts = [None, "", " \n ", "one  two\tthree", "ha ha ha ha ha", "ha\nha ha  ha ha ha\n\nthe end"]
    docs = documents(texts + texts[-1:], [0, 1, 2, 3, 4, 5, 5]).withColumns(
        {name: F.lit("other") for name in ("runs", "n_words", "row")})
    found = sorted((r.row.doc_id, r.collapsed_text, len(r.runs), r.row.runs)
                   for r in collapse_runs(docs).collect())
    assert found == [(i, text or "", 0, "other") for i, text in enumerate(texts[:5])] + [
        (5, "ha the end", 1, "other")] * 2
    assert collapse_runs(docs.limit(0)).collect() == []


def test_one_word_said_very_often(documents):
    row, = collapse_runs(documents(["no " * 300_000])).collect()
    assert [tuple(run) for run in row.runs] == [(0, 300_000, 1)] and row.collapsed_text == "no"
