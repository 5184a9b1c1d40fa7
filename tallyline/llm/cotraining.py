"""A quality classifier that learns from two views of a document, by co-training.

One view is the text's words, the other what is known of the page: language,
source, size and layout. Each view's classifier labels all documents that it is sure
of for the other to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import WordHashes, text_groups, utf8, with_row

#: Features of a view fall into so many buckets.
BUCKETS = 1 << 16
LOWER = bytes(range(256)).lower()
NOT_IN_WORDS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SYMBOLS, CAPITALS = b"#*$%&|<>!", bytes(range(65, 91))

SCORES = "text_score double, page_score double, score double"


def _share_left(text: bytes, removed: bytes) -> int:
    """The share of ``removed`` characters in the text, in twentieths."""
    return 20 * (len(text) - len(text.translate(None, removed))) // max(len(text), 1)


@dataclass
class Features:
    """For each document, the buckets of the features that it has."""

    bucket: np.ndarray
    document: np.ndarray
    n_documents: int

    @classmethod
    def of(cls, hashes: np.ndarray, starts: np.ndarray) -> Features:
        n = len(starts) - 1
        keys = np.sort(np.repeat(np.arange(n), np.diff(starts)) * BUCKETS
                       + (hashes >> np.uint64(48)).astype(np.int64))
        keys = keys[np.diff(keys, prepend=-1) > 0]
        return cls((keys % BUCKETS).astype(np.int32), (keys // BUCKETS).astype(np.int32), n)

    @classmethod
    def joined(cls, lists: list[np.ndarray]) -> Features:
        return cls(np.concatenate([np.empty(0, np.int32), *lists]),
                   np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in lists]),
                   len(lists))

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """The sum of its features' weights for each document."""
        return np.bincount(self.document, weights[self.bucket], self.n_documents)

    def totals_by_bucket(self, values: np.ndarray) -> np.ndarray:
        """The sum over the documents that have it for each feature."""
        return np.bincount(self.bucket, values[self.document], BUCKETS)


def _text_features(texts: list[bytes], word_hashes: WordHashes) -> Features:
    """Distinct words without case and punctuation, and how the text is written."""
    documents = []
    for text in texts:
        words = text.translate(LOWER, NOT_IN_WORDS).split()
        distinct = set(words)
        variety = 20 * len(distinct) // max(len(words), 1)
        documents.append([*distinct, b"#symbols %d" % _share_left(text, SYMBOLS),
                          b"#capitals %d" % _share_left(text, CAPITALS), b"#variety %d" % variety])
    return Features.of(*word_hashes.arrays(documents))


def _page_features(texts: list[bytes], lang: list[str | None], source: list[str | None],
                   word_hashes: WordHashes) -> Features:
    """Language, source, size and line layout, none of the words."""
    documents = []
    for text, *page in zip(texts, lang, source):
        lines = text.count(b"\n") + 1
        documents.append([
            f"lang {page[0]}".encode(), f"source {page[1]}".encode(), f"both {page}".encode(),
            b"size %d" % len(text).bit_length(), b"lines %d" % lines.bit_length(),
            b"line size %d" % (len(text) // lines).bit_length()])
    return Features.of(*word_hashes.arrays(documents))


def _both_views(rows: pa.StructArray, word_hashes: WordHashes
                ) -> Iterator[tuple[slice, Features, Features]]:
    texts = utf8(pc.struct_field(rows, "text"))
    lang, source = (pc.struct_field(rows, name).to_pylist() for name in ("lang", "source"))
    for part in text_groups(texts):
        yield (part, _text_features(texts[part], word_hashes),
               _page_features(texts[part], lang[part], source[part], word_hashes))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_few(columns: np.ndarray, good: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression on a few columns (the last: ones), by Newton's method."""
    weights = np.zeros(columns.shape[1])
    for _ in range(steps):
        p = _sigmoid(columns @ weights)
        slope = columns.T @ (p - good) + 0.01 * weights
        curve = (columns * (p * (1 - p))[:, None]).T @ columns + 0.01 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _telling(seen: np.ndarray, in_good: np.ndarray, share: float) -> np.ndarray:
    """Features that good documents have significantly more or less often (3 standard deviations)."""
    spread = np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    return (seen >= 5) & (np.abs(in_good - seen * share) > 3 * spread)


def _log_odds_of(given: np.ndarray) -> np.ndarray:
    """For each telling feature, the log-odds of a good document that its counts show."""
    counts, (n_bad, n_good) = given[:, :BUCKETS], given[:, BUCKETS]
    odds = np.log((counts[1] + 1) / (n_good + 2)) - np.log((counts[0] + 1) / (n_bad + 2))
    return np.where(_telling(counts.sum(0), counts[1], n_good / max(n_good + n_bad, 1)), odds, 0.0)


@dataclass
class View:
    """A classifier on one view; its score is the calibrated log-odds of a good document."""

    weights: np.ndarray
    scale: float
    shift: float

    @classmethod
    def fit(cls, features: Features, good: np.ndarray, held: np.ndarray, given: np.ndarray,
            steps: int = 200, rate: float = 0.2) -> View:
        """Learn from labelled documents, and calibrate on the ``held`` ones among them.

        ``given`` has, for bad and good documents that the other view labelled, how many have
        each feature (last: how many there are). Weights start from what these say, and
        stay there for features that no labelled document has.
        """
        known = ~held
        n = max(known.sum(), 1)
        seen = features.totals_by_bucket(known.astype(float))
        in_good = features.totals_by_bucket((known & (good > 0)).astype(float))
        chosen = _telling(seen, in_good, good[known].mean() if known.any() else 0.5)
        used = chosen[features.bucket] & known[features.document]
        part = Features(features.bucket[used], features.document[used], features.n_documents)
        start, past = _log_odds_of(given), np.full(BUCKETS, 1e-8)
        weights = start.copy()
        shift, past_shift = 0.0, 1e-8
        for _ in range(steps):
            error = np.where(known, _sigmoid(part.totals(weights) + shift) - good, 0) / n
            slope = part.totals_by_bucket(error) + 1e-4 * (weights - start)
            past, past_shift = past + slope ** 2, past_shift + error.sum() ** 2
            weights -= rate * slope / np.sqrt(past)
            shift -= rate * error.sum() / np.sqrt(past_shift)
        raw = features.totals(weights)[held]
        return cls(weights, *_fit_few(np.c_[raw, np.ones(len(raw))], good[held]))

    def log_odds(self, features: Features) -> np.ndarray:
        return self.scale * features.totals(self.weights) + self.shift


@dataclass
class CoTrained:
    """Both views' classifiers and the weights that combine them."""

    text: View
    page: View
    weights: np.ndarray

    def scores(self, text: Features, page: Features) -> list[np.ndarray]:
        """Probability of a good document by text, by page and by both."""
        a, b = self.text.log_odds(text), self.page.log_odds(page)
        return [_sigmoid(a), _sigmoid(b), _sigmoid(np.c_[a, b, np.ones(len(a))] @ self.weights)]


def _shared_labels(rows: DataFrame, models: list[View], sure: float) -> np.ndarray:
    """What each view is given by the other: (view, bad or good, feature and total) counts.

    Every row is labelled, by each view that is ``sure`` of it. Tasks pass on sums.
    """
    shape = (2, 2, BUCKETS + 1)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes, counts = WordHashes(), np.zeros(shape, np.int64)
        for batch in batches:
            for _, *views in _both_views(batch.column("row"), word_hashes):
                for taker, giver in ((0, 1), (1, 0)):
                    p = _sigmoid(models[giver].log_odds(views[giver]))
                    for good, chosen in enumerate((p <= 1 - sure, p >= sure)):
                        counts[taker, good, :BUCKETS] += views[taker].totals_by_bucket(
                            chosen.astype(float)).astype(np.int64)
                        counts[taker, good, BUCKETS] += chosen.sum()
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["at", "n"])

    sums = rows.mapInArrow(label, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    given = np.zeros(shape)
    given.ravel()[sums.column("at").to_numpy()] = sums.column("n").to_numpy()
    return given


def co_train(views: tuple[Features, Features], good: np.ndarray, held: np.ndarray,
             others: DataFrame, rounds: int = 3, sure: float = 0.99) -> CoTrained:
    """Train both views on labelled documents, exchanging labels for all ``others``.

    The ``held`` documents are kept for calibration. After each round but the last, each
    view passes on the documents that it is ``sure`` of.
    """
    given = np.zeros((2, 2, BUCKETS + 1))
    for turn in range(rounds):
        models = [View.fit(features, good, held, labels) for features, labels in zip(views, given)]
        if turn + 1 < rounds and len(good):
            given = _shared_labels(others, models, sure)
    both = np.c_[models[0].log_odds(views[0]), models[1].log_odds(views[1]), np.ones(len(good))]
    return CoTrained(*models, _fit_few(both[held], good[held]))


def _chosen_labels(docs: DataFrame, labels: DataFrame, n_labelled: int) -> DataFrame:
    """The labels to learn from: those of documents whose ids hash lowest, ``n_labelled`` at most."""
    ids = docs.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL").distinct()
    marked = (labels.select(F.col("doc_id").cast("long"), F.col("good").cast("boolean"))
              .filter("good IS NOT NULL").groupBy("doc_id").agg(F.min("good").alias("good")))
    chosen = ids.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_labelled)
    return docs.sparkSession.createDataFrame([tuple(row) for row in chosen.collect()],
                                             "sample_id long, good boolean")


def classify_quality(docs: DataFrame, labels: DataFrame, n_labelled: int = 20_000,
                     threshold: float = 0.5) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, lang, source, ...) as ``row``, with scores and ``kept``.

    ``labels`` (doc_id, good) marks known documents; of contradicting labels the
    bad one counts, and null ones are left out. The classifiers learn on the
    driver from ``n_labelled`` labelled documents at most. Between rounds they label all
    other rows for each other, in Spark tasks that return counts for each feature. Then
    they score every row, the same however rows are partitioned. ``text_score``,
    ``page_score`` and ``score`` (both combined) are probabilities of a good document;
    rows are ``kept`` from ``threshold``. Without labels all scores are 0.5 and all rows
    are kept.

    Null texts are empty, null languages and sources are values of their own, and
    repeated rows get equal scores. Extra columns stay inside ``row``.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            for part, *views in _both_views(batch.column("row"), word_hashes):
                lists = [pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(view.document, np.arange(view.n_documents + 1)),
                             pa.int32()), pa.array(view.bucket, pa.int32())) for view in views]
                own = batch.select(["sample_id", "text_key", "good", "held"]).slice(
                    part.start, views[0].n_documents)
                yield pa.RecordBatch.from_arrays([*own.columns, *lists],
                                                 [*own.schema.names, "text", "page"])

    chosen = F.broadcast(_chosen_labels(docs, labels, n_labelled))
    rows = docs.select(F.struct("text", "lang", "source").alias("row"),
                       F.col("doc_id").cast("long").alias("number"))
    held = F.pmod(F.xxhash64(F.lit("held back"), "sample_id"), F.lit(4)) == 0
    sample = (rows.join(chosen, F.col("number") == F.col("sample_id"))
              .select("row", "sample_id", F.xxhash64("row").alias("text_key"), "good",
                      held.alias("held"))
              .mapInArrow(extract, "sample_id long, text_key long, good boolean, held boolean, "
                                   "text array<int>, page array<int>").toArrow()
              .sort_by([("sample_id", "ascending"), ("text_key", "ascending")]))
    views = tuple(Features.joined([np.asarray(x.values, np.int32) for x in sample.column(view)])
                  for view in ("text", "page"))
    good, held_back = (sample.column(name).to_numpy().astype(bool) for name in ("good", "held"))
    others = rows.join(chosen, F.col("number") == F.col("sample_id"), "left_anti").select("row")
    model = co_train(views, good.astype(float), held_back, others)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            for part, text, page in _both_views(batch.column("row"), word_hashes):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(part.start, text.n_documents),
                     *map(pa.array, model.scores(text, page))],
                    ["row", *(field.split()[0] for field in SCORES.split(", "))])

    rows = docs.select(F.struct("*").alias("row"))
    return (rows.mapInArrow(score, with_row(rows, SCORES))
            .withColumn("kept", F.col("score") >= threshold))
