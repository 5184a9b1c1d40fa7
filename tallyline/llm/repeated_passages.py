"""Removal of passages that an earlier document already holds, word for word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import (WordHashes, mix, run_hashes, sliding_minimum, text_groups,
                                 utf8, with_row)
from tallyline.session import new_work_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")

SEEDS = "anchor long, context long, doc_id long, text_key int, first int, windows int"
WINDOWS = "anchor long, window_hash long, doc_id long, text_key int, first int"


def _seeds(docs: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """Each document's windows of ``length`` words, as runs that share an anchor.

    A window's anchor is the least hash of the ``anchor_words``-word runs in it
    (winnowing). Equal windows have equal anchors, so a passage of a window's
    length can only repeat where an anchor does. ``context`` is a hash of all of
    the run's windows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            texts = utf8(batch.column("text"))
            for group in text_groups(texts):
                hashes, starts = word_hashes.arrays([text.split() for text in texts[group]])
                n_windows = np.maximum(np.diff(starts) - length + 1, 0)
                if not n_windows.any():
                    continue
                document = np.repeat(np.arange(len(n_windows)), n_windows)
                first = np.arange(len(document)) - np.repeat(
                    np.cumsum(n_windows) - n_windows, n_windows)
                at = starts[document] + first
                anchor = sliding_minimum(run_hashes(hashes, anchor_words),
                                         length - anchor_words + 1)[at]
                run = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1])
                                           | (document[1:] != document[:-1])])
                windows = np.diff(np.r_[run, len(anchor)])
                place = np.arange(len(anchor)) - np.repeat(run, windows)
                context = np.add.reduceat(
                    mix(run_hashes(hashes, length)[at], place.astype(np.uint64)), run)
                own = batch.select(["doc_id", "text_key"]).take(
                    pa.array(group.start + document[run]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[run].view(np.int64)), pa.array(context.view(np.int64)),
                     own.column("doc_id"), own.column("text_key"),
                     pa.array(first[run].astype(np.int32)), pa.array(windows.astype(np.int32))],
                    [field.split()[0] for field in SEEDS.split(", ")])

    return docs.mapInArrow(find, SEEDS)


def _windows(docs_with_runs: DataFrame, length: int) -> DataFrame:
    """A row for each window of the runs listed in ``runs`` (anchor, first, windows)."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            texts = utf8(batch.column("text"))
            for group in text_groups(texts):
                hashes, starts = word_hashes.arrays([text.split() for text in texts[group]])
                runs = batch.column("runs").slice(group.start, group.stop - group.start)
                document = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
                anchor, first, windows = (
                    field.to_numpy(zero_copy_only=False) for field in runs.flatten().flatten())
                run = np.repeat(np.arange(len(first)), windows)
                first = first[run] + np.arange(len(run)) - np.repeat(
                    np.cumsum(windows) - windows, windows)
                found = run_hashes(hashes, length)[starts[document[run]] + first]
                own = batch.select(["doc_id", "text_key"]).take(
                    pa.array(group.start + document[run]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[run]), pa.array(found.view(np.int64)),
                     own.column("doc_id"), own.column("text_key"),
                     pa.array(first.astype(np.int32))],
                    [field.split()[0] for field in WINDOWS.split(", ")])

    return docs_with_runs.mapInArrow(extend, WINDOWS)


def repeated_runs(docs: DataFrame, length: int, anchor_words: int) -> DataFrame:
    """Runs of windows that also start in a document with a smaller doc_id.

    ``docs`` has doc_id, text and text_key. Returns doc_id, text_key, first (the
    first window's word, from 0) and windows.

    Documents meet on anchors. A run whose whole context is in a smaller document
    repeats as a whole. Otherwise the match is extended from the anchor window by
    window, against the smallest document for each different context of that
    anchor; all of its runs with the context take part, as one text may hold a
    passage several times. A passage thus costs as much as its contexts differ,
    not as many pairs of documents hold it.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")
    _seeds(docs, length, anchor_words).write.parquet(f"{folder}/seeds")
    seeds = spark.read.parquet(f"{folder}/seeds")
    smallest = seeds.groupBy("anchor", "context").agg(F.min("doc_id").alias("smallest_id"))
    (seeds.join(smallest, ["anchor", "context"]).drop("context")
     .write.parquet(f"{folder}/compared"))
    compared = spark.read.parquet(f"{folder}/compared")

    whole = (compared.filter("doc_id > smallest_id")
             .select("doc_id", "text_key", "first", "windows"))

    unmatched = compared.filter("doc_id = smallest_id")
    shared = (unmatched.groupBy("anchor")
              .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .filter("low < high").select("anchor"))
    runs = (unmatched.join(shared, "anchor").groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("anchor", "first", "windows")).alias("runs")))
    _windows(docs.join(runs.hint("shuffle_hash"), ["doc_id", "text_key"])
             .select("doc_id", "text_key", "text", "runs"), length
             ).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    least = windows.groupBy("anchor", "window_hash").agg(F.min("doc_id").alias("least_id"))
    single = (windows.join(least, ["anchor", "window_hash"]).filter("doc_id > least_id")
              .select("doc_id", "text_key", "first", F.lit(1).alias("windows")))
    return whole.union(single)


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """The text without the words that ``removed`` marks, its other parts a space apart."""
    words = list(WORD.finditer(text))
    edges = np.flatnonzero(np.diff(np.r_[True, removed, True]))
    return b" ".join(text[words[first].start():words[end - 1].end()]
                     for first, end in edges.reshape(-1, 2).tolist())


def remove_repeated_passages(docs: DataFrame, length: int = 50,
                             anchor_words: int = 16) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``row``, with what is left of its text.

    A window is ``length`` consecutive words. Every word is removed that lies in a
    window whose word sequence also starts in a document with a smaller doc_id;
    windows are judged on the input, so what is removed there still counts.

    ``n_words`` and ``n_removed`` count the text's words. ``kept_text`` is the
    text itself if no word goes; otherwise the parts between removed passages,
    joined by a space. A null text is empty. Rows with a null doc_id are kept
    whole and not compared. Rows that share a doc_id are judged one by one and
    never against each other. Extra columns stay inside ``row``.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.hash("text").alias("text_key"))
    runs = (repeated_runs(keyed.filter("doc_id IS NOT NULL").drop("row"), length, anchor_words)
            .distinct().groupBy("doc_id", "text_key")
            .agg(F.collect_list(F.struct("first", "windows")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            texts = utf8(pc.struct_field(batch.column("row"), "text"))
            for text, runs in zip(texts, batch.column("runs").to_pylist()):
                removed = np.zeros(len(text.split()), bool)
                for run in runs or ():
                    removed[run["first"]:run["first"] + run["windows"] + length - 1] = True
                n_words.append(len(removed))
                n_removed.append(int(removed.sum()))
                kept.append((_without(text, removed) if runs else text).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["row", "n_words", "n_removed", "kept_text"])

    rows = (keyed.join(runs.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
            .select("row", "runs"))
    return rows.mapInArrow(cut, with_row(rows, "n_words long, n_removed long, kept_text string"))
