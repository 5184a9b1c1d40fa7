"""Rules that tell usable documents from junk.

Two counting rules come first: enough words, and not mostly repeated ones. The
others are judged by how much likelier their words are in trusted documents than
in the corpus at large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import WordHashes, mix, run_hashes, text_groups, utf8, with_row

#: N-grams of one and two words fall into 2 ** BUCKET_BITS buckets.
BUCKET_BITS = 16
#: Bytes other than the first of a character, and white space: what remains counts word characters.
NOT_WORD_CHARACTERS = bytes([*range(0x80, 0xC0), *b" \t\n\v\f\r"])
SYMBOLS = b"#*$%&|<>"
#: What is added to a bucket's counts in either corpus, scaled to the same size.
SMOOTHING = 2.0
#: So many trusted ids at most are sent to every task. With more, texts are shuffled to meet them.
SENT_IDS = 2_000_000

FIGURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, ratio double")


@dataclass
class _Group:
    """Some texts with their words' hashes in one array."""

    texts: list[bytes]
    hashes: np.ndarray
    starts: np.ndarray

    def __post_init__(self) -> None:
        self.n_words = np.diff(self.starts)
        self.document = np.repeat(np.arange(len(self.texts)), self.n_words)

    def runs(self, length: int) -> np.ndarray:
        """Positions at which a run of so many words of one document starts."""
        last = self.starts[1:][self.document] - length
        return np.flatnonzero(np.arange(len(self.hashes)) <= last)

    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """The bucket of each n-gram, and its document."""
        pairs = self.runs(2)
        grams = np.concatenate([self.hashes, run_hashes(self.hashes, 2)[pairs]])
        return ((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                np.concatenate([self.document, self.document[pairs]]))

    def repeated_words(self) -> np.ndarray:
        """Words of each document in 3-word windows that it holds more than once."""
        at = self.runs(3)
        windows = mix(run_hashes(self.hashes, 3)[at], self.document[at].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        again = at[order[np.r_[same, False] | np.r_[False, same]]] if len(at) else at
        covered = np.zeros(len(self.hashes), bool)
        for i in range(3):
            covered[again + i] = True
        return np.bincount(self.document[covered], minlength=len(self.texts))


def _groups(texts: list[bytes], word_hashes: WordHashes) -> Iterator[tuple[slice, _Group]]:
    for part in text_groups(texts):
        yield part, _Group(texts[part],
                           *word_hashes.arrays([text.split() for text in texts[part]]))


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


@dataclass
class WordShares:
    """How often each bucket occurs in the corpus (``everywhere``) and in trusted documents."""

    everywhere: np.ndarray
    trusted: np.ndarray

    def log_ratios(self, buckets: np.ndarray, own: np.ndarray | int = 0,
                   n_own: np.ndarray | int = 0) -> np.ndarray:
        """The log of each bucket's share in trusted documents over its share everywhere.

        ``own`` of the bucket's occurrences, and ``n_own`` of all, are left out of the trusted ones.
        """
        scale = (self.trusted.sum() - n_own) / max(self.everywhere.sum(), 1)
        return np.log((self.trusted[buckets] - own + SMOOTHING)
                      / (self.everywhere[buckets] * scale + SMOOTHING))

    def mean_ratios(self, buckets: np.ndarray, document: np.ndarray,
                    trusted: np.ndarray) -> np.ndarray:
        """The mean log ratio of each document's n-grams, 0 without any.

        A trusted document is judged by the others: its own n-grams are left out of the counts.
        """
        n_grams = np.bincount(document, minlength=len(trusted))
        ratios = self.log_ratios(buckets)
        at = np.flatnonzero(trusted[document])
        _, which, own = np.unique((document[at] << BUCKET_BITS) | buckets[at],
                                  return_inverse=True, return_counts=True)
        ratios[at] = self.log_ratios(buckets[at], own[which], n_grams[document[at]])
        return np.bincount(document, ratios, len(trusted)) / np.maximum(n_grams, 1)


def with_trust(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Each of ``docs`` as ``row``, and whether its doc_id is in ``trusted``."""
    ids = (trusted.select(F.col("doc_id").cast("long").alias("trusted_id"))
           .filter("trusted_id IS NOT NULL").distinct())
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return (docs.select(F.struct("*").alias("row"))
            .join(ids, F.col("row.doc_id").cast("long") == F.col("trusted_id"), "left")
            .select("row", F.isnotnull("trusted_id").alias("trusted")))


def word_shares(rows: DataFrame) -> WordShares:
    """The n-grams of all ``rows`` (``row``, ``trusted``) by bucket."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes, everywhere, trusted = WordHashes(), np.zeros(size), np.zeros(size)
        for batch in batches:
            chosen = batch.column("trusted").to_numpy(zero_copy_only=False)
            for part, group in _groups(utf8(batch.column("text")), word_hashes):
                buckets, document = group.buckets()
                everywhere += np.bincount(buckets, minlength=size)
                trusted += np.bincount(buckets[chosen[part][document]], minlength=size)
        held = np.flatnonzero(everywhere)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held), pa.array(everywhere[held]), pa.array(trusted[held])],
            ["bucket", "everywhere", "trusted"])

    counts = (rows.select("row.text", "trusted")
              .mapInArrow(count, "bucket long, everywhere double, trusted double")
              .groupBy("bucket").agg(F.sum("everywhere"), F.sum("trusted")).toPandas().to_numpy())
    everywhere, trusted = np.zeros(size), np.zeros(size)
    buckets = counts[:, 0].astype(np.int64)
    everywhere[buckets], trusted[buckets] = counts[:, 1], counts[:, 2]
    return WordShares(everywhere, trusted)


def with_figures(rows: DataFrame, shares: WordShares) -> DataFrame:
    """The documents of ``rows`` (``row``, ``trusted``) with the figures of their texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for part, group in _groups(utf8(pc.struct_field(batch.column("row"), "text")),
                                       word_hashes):
                buckets, document = group.buckets()
                n = len(group.texts)
                columns = [
                    group.n_words,
                    [len(text.translate(None, NOT_WORD_CHARACTERS)) for text in group.texts],
                    [len(text) - len(text.translate(None, SYMBOLS)) for text in group.texts],
                    [_duplicate_lines(text) for text in group.texts],
                    group.repeated_words(), shares.mean_ratios(buckets, document, trusted[part])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(part.start, n), *map(pa.array, columns)],
                    ["row", *(field.split()[0] for field in FIGURES.split(", "))])

    return rows.mapInArrow(measure, with_row(rows, FIGURES))


def judge_quality(docs: DataFrame, trusted: DataFrame, min_words: int = 50,
                  max_repeated_percent: int = 50, lost_share: float = 0.005) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``row``, with figures and ``kept``.

    ``base_failed`` documents have fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of their words in repeated 3-word windows. Of the
    others those are kept whose mean log-likelihood ratio reaches the threshold:
    the value that all but ``lost_share`` of trusted documents reach.

    ``trusted`` holds the doc_id of good documents. All of them count, for the trusted
    word counts and for the threshold; each is measured against the counts of the
    others, so that knowing it is no advantage. Without trusted documents, the counting
    rules alone decide.

    A null text has no words and fails. Repeated rows and null ids are judged
    like others, and extra columns stay inside ``row`` whatever their names.
    """
    rows = with_trust(docs, trusted)
    shares = word_shares(rows)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    threshold = (with_figures(rows.filter("trusted"), shares).filter(~failed)
                 .agg(F.percentile("ratio", F.lit(lost_share))).first()[0])
    passed = F.lit(True) if threshold is None else F.col("ratio") >= threshold
    return (with_figures(rows, shares)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & passed))
