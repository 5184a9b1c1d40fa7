"""Log-probabilities of texts under a probabilistic suffix tree of words.

The tree grows from the root, one word of context at a time, over all words of the
corpus. Texts are stored once as portions of numbered words. In each step, every
portion asks for the corpus-wide counts of the stretches that it holds, each of them
once, and gets them back; no stretch, however common, brings more than one figure from
each portion to the task that adds them up. Words get numbers, the common ones small
ones, so that words and pairs of words are named in few bytes; longer stretches by hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.words import mix, text_groups, utf8
from tallyline.session import new_work_dir
from tallyline.sources.files import storage

#: Stands for the end of a text among its words, as no word can.
END_MARK = b"\n"
#: Counts are added up in this many parts at least.
LEAST_PARTS = 64

#: So many neighbouring numbers, or pairs that differ in their last word's number, go to one part.
NEIGHBOURS = 10
#: Removes the files of a shuffle when the job that needed them ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: A portion's texts, and its different words by their hashes with how often each is learnt from.
TEXTS = "portion long, doc_ids array<long>, lengths binary, words binary"
VOCABULARY = "portion long, hashes binary, learnt binary"
#: Each different word's number and corpus-wide count.
WORDS = "portion long, numbers binary, counts binary, largest long, n_seen long, total long"
#: What a portion asks for has ``keys`` and ``figures`` for each of them; answers have ``figures``.
NOTES = ("portion long, kind string, part long, keys binary, figures binary, n_seen long, "
         "total long")
#: What a portion knows of its words, documents and tokens at some length of contexts.
STATE = "portion long, n_open long, documents binary, tokens binary, seen binary, logs binary"
RESULT = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_log double, "
          "tree_log double")
#: Figures that aren't whole are added up in such fractions, which take few bytes.
FRACTIONS = 1 << 16


def _in_arrow(columns: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])


NOTES_IN_ARROW, WORDS_IN_ARROW, STATE_IN_ARROW = map(_in_arrow, (NOTES, WORDS, STATE))


def held_out(doc_ids: list[int | None], folds: int = 7, fold: int = 2) -> list[bool]:
    """Whether the CRC-32 of an id as text falls in the fold kept for testing."""
    return [zlib.crc32(b"" if i is None else b"%d" % i) % folds == fold for i in doc_ids]


def _packed(values: np.ndarray) -> bytes:
    """Numbers in few bytes: their first bytes, then their second ones, and so on, compressed."""
    by_place = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(by_place.tobytes(), 1)


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    by_place = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(by_place.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbered words and their vocabulary, a row of each for ``size`` tokens or a little more."""
    number, numbers, doc_ids, lengths, words = TaskContext.get().partitionId() << 32, None, [], [], []
    schema = pa.schema({"portion": pa.int64(), "doc_ids": pa.list_(pa.int64())}
                       | dict.fromkeys(["lengths", "words", "hashes", "learnt"], pa.binary())
                       | {"kind": pa.string()})

    def rows() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh64_intdigest(word) for word in numbers], np.uint64)
        tokens = np.concatenate(words)
        learnt = np.bincount(tokens, np.repeat(~np.array(held_out(doc_ids)), lengths), len(hashes))
        return pa.RecordBatch.from_pylist([
            {"portion": number, "kind": "texts", "doc_ids": doc_ids,
             "lengths": _packed(np.array(lengths)), "words": _packed(tokens)},
            {"portion": number, "kind": "vocabulary", "hashes": _packed(hashes),
             "learnt": _packed(learnt.astype(np.int64))}], schema)

    for batch in batches:
        texts, ids = utf8(batch.column("text")), batch.column("doc_id").to_pylist()
        for group in text_groups(texts, 2_000_000):
            if numbers is None:
                numbers, doc_ids, lengths, words = _Numbers({END_MARK: 0}), [], [], []
            tokens = [[*text.lower().split(), END_MARK] for text in texts[group]]
            doc_ids += ids[group]
            lengths += map(len, tokens)
            words.append(np.fromiter(map(numbers.__getitem__, chain.from_iterable(tokens)), np.int32))
            if sum(map(len, words)) >= size:
                yield rows()
                number, numbers = number + 1, None
    if numbers is not None:
        yield rows()


def _by_part(keys: np.ndarray, parts: int, named: bool) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted keys by part, and where each part starts (and the end).

    Hashes are dealt by range. Numbers of words and pairs (``named``) are dealt in small
    groups of neighbours, which take few bytes, as most are common words.
    """
    spread = mix(keys >> np.uint64(NEIGHBOURS), np.uint64(0)) if named else keys
    part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    part = part.astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


class _Questions:
    """What a portion asks about the whole corpus, and the answers to what it asked before."""

    def __init__(self, portion: int, parts: int, answers: pa.Table | None = None) -> None:
        self.number, self.parts, self.asked = portion, parts, []
        self.answers: dict[str, list[tuple[int, bytes]]] = {}
        for note in answers.select(["kind", "part", "figures"]).to_pylist() if answers else []:
            self.answers.setdefault(note["kind"], []).append((note["part"], note["figures"]))

    def ask(self, kind: str, keys: np.ndarray, *figures: np.ndarray, named: bool = False) -> None:
        """Ask for the corpus-wide sums of each key's figures, which are rounded here."""
        keys, own = np.unique(keys, return_inverse=True)
        sums = np.rint([np.bincount(own, values, len(keys)) for values in figures]).astype(np.int64)
        order, edges = _by_part(keys, self.parts, named)
        keys, sums = keys[order], sums[:, order]
        for part in np.flatnonzero(np.diff(edges)).tolist():
            held = slice(edges[part], edges[part + 1])
            self.asked.append({"portion": self.number, "kind": kind, "part": part,
                               "keys": _packed(np.diff(keys[held], prepend=np.uint64(0))),
                               "figures": _packed(sums[:, held])})

    def answer(self, kind: str, keys: np.ndarray, n_figures: int = 1, named: bool = False) -> np.ndarray:
        """The sums for these keys, which ``ask`` asked for before."""
        keys, own = np.unique(keys, return_inverse=True)
        sums = np.zeros((n_figures, len(keys)), np.int64)
        if len(keys):
            sums[:, _by_part(keys, self.parts, named)[0]] = np.concatenate(
                [_unpacked(figures, np.int64).reshape(n_figures, -1)
                 for _, figures in sorted(self.answers[kind])], axis=1)
        return sums[:, own]

    def questions(self) -> pa.Table:
        return pa.Table.from_pylist(self.asked, NOTES_IN_ARROW)


class _Portion(_Questions):
    """The tokens of one portion and what it knows of them so far.

    ``paired`` says that the numbers of two words fit in one key.
    """

    def __init__(self, portion: pa.Table, parts: int, paired: bool, answers: pa.Table | None = None) -> None:
        self.row = row = portion.to_pylist()[0]
        super().__init__(row["portion"], parts, answers)
        self.paired = paired
        self.lengths = _unpacked(row["lengths"], np.int64)
        self.numbers = _unpacked(row["numbers"], np.uint64)
        self.hashes = mix(self.numbers, np.uint64(0))
        self.counts = _unpacked(row["counts"], np.int64)
        self.words = _unpacked(row["words"], np.int32)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        starts = np.cumsum(self.lengths) - self.lengths
        self.place = np.arange(len(self.words)) - starts[self.document]
        self.learnt = ~np.array(held_out(row["doc_ids"]))[self.document]

    def named(self, n_words: int) -> bool:
        """Whether stretches of so many words have their numbers as keys, not a hash."""
        return n_words <= 1 + self.paired

    def _before(self, at: np.ndarray, back: int) -> np.ndarray:
        """The word so many places before each token; the end stands before a text."""
        return np.where(at >= back, self.words[at - back], 0) if back else self.words[at]

    def stretch(self, at: np.ndarray, first: int, last: int = 0) -> np.ndarray:
        """A key of the words from ``first`` to ``last`` places before each token."""
        found = np.zeros(len(at), np.uint64)
        for back in range(first, last - 1, -1):
            word = self._before(at, back)
            found = ((found << np.uint64(32)) | self.numbers[word] if self.named(first - last + 1)
                     else mix(found, self.hashes[word]))
        return found

    def by_document(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.document[at], values, len(self.lengths))

    def state(self, documents: np.ndarray, n_open: int, **others: bytes | None) -> pa.Table:
        """What to know in the next step, in which ``n_open`` tokens may get longer contexts."""
        return pa.Table.from_pylist([{"portion": self.number, "n_open": n_open,
                                      "documents": _packed(documents)} | others], STATE_IN_ARROW)


def _add_up(asked: pa.Table, parts: int, min_count: int, min_gain: float) -> pa.Table:
    """Answers to all portions that ask for keys of one part.

    For words, the answer is their count and their number, which is 0 for all that are too
    rare to be counted after or in a context. For contexts, the answer is how many tokens
    follow and how many different ones, or zeros if the context doesn't join the tree. The
    first row also says how many keys occur, and how often in all.
    """
    keys = [np.cumsum(_unpacked(value, np.uint64), dtype=np.uint64)
            for value in asked.column("keys").to_pylist()]
    figures = [_unpacked(value, np.int64).reshape(-1, len(own))
               for own, value in zip(keys, asked.column("figures").to_pylist())]
    distinct, own = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.array([np.bincount(own, values, len(distinct))
                     for values in np.concatenate(figures, axis=1)])
    kind = asked.column("kind")[0].as_py()
    if kind == "words":
        common_first = np.argsort(-sums[0], kind="stable")
        numbers = np.empty(len(distinct), np.int64)
        numbers[common_first] = np.arange(len(distinct)) * parts + asked.column("part")[0].as_py() + 1
        sums = np.array([sums[0], numbers * (sums[0] >= min(min_count, 2))])
    if kind == "contexts":
        n, gain, followers = sums[0], sums[1] / FRACTIONS, np.rint(sums[2] / FRACTIONS)
        gain = gain - n * np.log(np.maximum(n, 1))
        sums = np.array([n, followers]) * ((n >= min_count) & (gain > min_gain * followers))
    sums = sums.astype(np.int64)
    edges = np.cumsum([0, *map(len, keys)])
    answers = [_packed(sums[:, own[a:b]]) for a, b in zip(edges[:-1], edges[1:])]
    others = [0] * (len(keys) - 1)
    return pa.table([asked.column("portion"), asked.column("kind"), asked.column("part"),
                     pa.nulls(len(keys), pa.binary()), answers,
                     [int(np.count_nonzero(sums[0])), *others], [int(sums[0].sum()), *others]],
                    schema=NOTES_IN_ARROW)


class _Level:
    """The tokens of a portion that may have a context of ``length`` words in the tree.

    ``seen`` says how often each occurs after that context, ``logs`` its log-probability
    after a shorter one. A longer context is counted if it fits in the text and is common.
    It is the stretch that ends at the token before, if the context there is tried.
    """

    def __init__(self, portion: _Portion, length: int, min_count: int, word_logs) -> None:
        self.portion, self.length, row, counts = portion, length, portion.row, portion.counts
        if length:
            self.at = np.flatnonzero(np.unpackbits(_unpacked(row["tokens"], np.uint8)))
            self.seen = _unpacked(row["seen"], np.int64)
        else:
            self.at, self.seen = np.arange(len(portion.words)), counts[portion.words]
        self.logs = (_unpacked(row["logs"], np.float32).astype(float) if length > 1
                     else word_logs(counts)[portion.words[self.at]])  # follow from the words
        count = np.zeros(len(portion.words) + 1, np.int64)
        count[self.at + 1] = self.seen
        count[0] = count[-1]  # an end stands before the first text and after the last
        self.may_grow = (portion.place[self.at] >= length) & (count[self.at] >= min_count)
        # What occurs once without the longer context's first word is not counted after it.
        self.counted_on = self.may_grow & (self.seen > 1)

    def ask(self) -> pa.Table:
        """Ask how well contexts of this length tell what follows, and count longer ones."""
        portion, at, grown, length = self.portion, self.at, self.at[self.counted_on], self.length
        portion.ask("stretches", portion.stretch(grown, length + 1), portion.learnt[grown],
                    named=portion.named(length + 2))
        if self.length:
            learnt, times = portion.learnt[at], np.maximum(self.seen, 1)
            counted = learnt & (self.seen > 0)
            portion.ask("contexts", portion.stretch(at, length, 1), counted,
                        counted * (np.log(times) - self.logs) * FRACTIONS, learnt / times * FRACTIONS,
                        named=portion.named(length))
        return portion.questions()

    def grow(self) -> pa.Table:
        """Take the answers: the next level, and sums for documents of the tokens that end here."""
        portion, at, logs, goes_on, length = self.portion, self.at, self.logs, self.may_grow, self.length
        if length:
            n, followers = portion.answer("contexts", portion.stretch(at, length, 1), 2, portion.named(length))
            kept = n > 0
            refined = (self.seen + followers * np.exp(logs)) / np.maximum(n + followers, 1)
            logs = np.where(kept, np.log(np.where(kept, refined, 1)), logs)
            goes_on = kept & goes_on
            documents = _unpacked(portion.row["documents"], float).reshape(3, -1).copy()
        else:
            documents = np.array([portion.by_document(at, self.seen > 0), portion.by_document(at, logs),
                                  np.zeros(len(portion.lengths))])
        documents[2] += portion.by_document(at, logs * ~goes_on)
        seen = np.zeros(len(at), np.int64)
        seen[self.counted_on] = portion.answer(
            "stretches", portion.stretch(at[self.counted_on], length + 1), named=portion.named(length + 2))[0]
        tokens = np.zeros(len(portion.words), bool)
        tokens[at[goes_on]] = True
        return portion.state(
            documents, int(goes_on.sum()), tokens=_packed(np.packbits(tokens)), seen=_packed(seen[goes_on]),
            logs=_packed(logs[goes_on].astype(np.float32)) if length else None)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside leave no shuffle files behind."""
    before = spark.conf.get(CLEANUP_CONF)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)


def _grow_tree(docs: DataFrame, folder: str, parts: int, buckets: int, portion_tokens: int,
               min_count: int, min_gain: float) -> tuple[int, int]:
    """Grow the tree until no context can; returns how many tokens it learnt from, and its last level.

    What a step needs no more is removed at once, so that the disk holds one step at a time.
    """
    spark = docs.sparkSession

    def table(name: str) -> str:
        return f"text_{name}_{folder.rsplit('-', 1)[1]}"

    def found(name: str) -> DataFrame:
        rows = spark.table(table(name))
        spark.sql(f"DROP TABLE {table(name)}")  # only the name goes; the files stay in the work folder
        return rows

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Rows in buckets by portion: they stay where they are while answers come to them."""
        rows.write.bucketBy(buckets, "portion").option("path", f"{folder}/{name}").saveAsTable(table(name))
        return found(name)

    def removed(name: str) -> None:
        files, path = storage(spark, f"{folder}/{name}")
        files.delete(path, True)

    def answered(questions: DataFrame, name: str) -> DataFrame:
        """Answers as files, so that the questions can go before the answers are used."""
        (questions.groupBy("kind", "part")
         .applyInArrow(lambda asked: _add_up(asked, parts, min_count, min_gain), NOTES)
         .write.parquet(f"{folder}/{name}"))
        return spark.read.schema(NOTES).parquet(f"{folder}/{name}")

    (docs.mapInArrow(lambda batches: _portions(batches, portion_tokens),
                     f"{TEXTS}, hashes binary, learnt binary, kind string")
     .write.partitionBy("kind").bucketBy(buckets, "portion").option("path", f"{folder}/portions")
     .saveAsTable(table("portions")))
    spark.sql(f"DROP TABLE {table('portions')}")

    def kind_of_portions(kind: str, columns: str) -> DataFrame:
        files, path = storage(spark, f"{folder}/portions/kind={kind}")
        files.mkdirs(path)  # no rows leave no folder
        spark.sql(f"CREATE TABLE {table(kind)} ({columns}) USING parquet CLUSTERED BY (portion) "
                  f"INTO {buckets} BUCKETS LOCATION '{folder}/portions/kind={kind}'")
        return found(kind)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            portion = _Questions(row["portion"], parts)
            portion.ask("words", _unpacked(row["hashes"], np.uint64), _unpacked(row["learnt"], np.int64))
            yield from portion.questions().to_batches()

    def number_words(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        portion = _Questions(row["portion"], parts, answers)
        counts, numbers = portion.answer("words", _unpacked(row["hashes"], np.uint64), 2)
        return pa.Table.from_pylist([{
            "portion": row["portion"], "numbers": _packed(numbers), "counts": _packed(counts),
            "largest": int(numbers.max()), "n_seen": sum(answers.column("n_seen").to_pylist()),
            "total": sum(answers.column("total").to_pylist())}], WORDS_IN_ARROW)

    vocabulary = kind_of_portions("vocabulary", VOCABULARY)
    answers = answered(vocabulary.mapInArrow(count_words, NOTES), "answers")
    words = stored(vocabulary.groupBy("portion").cogroup(answers.groupBy("portion"))
                   .applyInArrow(number_words, WORDS), "words")
    removed("answers")
    removed("portions/kind=vocabulary")
    kinds, total, largest = (n or 0 for n in words.agg(
        F.sum("n_seen"), F.sum("total"), F.max("largest")).first())
    paired = largest < 1 << 32

    def word_logs(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 1) / (total + kinds + 1))

    def ask(length: int):
        def step(table: pa.Table) -> pa.Table:
            if not table.column("n_open")[0].as_py():
                return NOTES_IN_ARROW.empty_table()
            return _Level(_Portion(table, parts, paired), length, min_count, word_logs).ask()
        return step

    def grow(length: int):
        def step(table: pa.Table, answers: pa.Table) -> pa.Table:
            if not table.column("n_open")[0].as_py():
                return table.select(STATE_IN_ARROW.names)
            return _Level(_Portion(table, parts, paired, answers), length, min_count, word_logs).grow()
        return step

    tokens = kind_of_portions("texts", TEXTS).join(
        words.select("portion", "numbers", "counts").hint("merge"), "portion")
    known, length = tokens.withColumn("n_open", F.lit(1)), 0
    while True:
        answers = answered(known.groupBy("portion").applyInArrow(ask(length), NOTES), f"answers_{length}")
        state = stored(known.groupBy("portion").cogroup(answers.groupBy("portion"))
                       .applyInArrow(grow(length), STATE), f"level_{length + 1}")
        removed(f"answers_{length}")
        if length:
            removed(f"level_{length}")
        length += 1
        if state.filter("n_open > 0").isEmpty():
            return total, length
        known = tokens.join(state.hint("merge"), "portion")


def score_texts(docs: DataFrame, min_count: int = 8, min_gain: float = 3.0,
                portion_tokens: int = 1_000_000, part_bytes: int = 64_000_000) -> DataFrame:
    """log10 probabilities of all texts, learnt from those outside the held-out fold.

    Tokens are words, A to Z as lower case, and one end. ``base_score`` takes each
    token's count in the training texts plus one; ``score`` is the suffix tree's.
    Returns doc_id, held_out, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score and score, a row for each input row. Null and empty
    texts have the end alone. A null doc_id counts as an empty one and stays null.
    Repeated rows count and are scored each. Other columns are left out.

    A context (the words before a token; before a text stands an end) joins the tree if
    it occurs ``min_count`` times in training, and what follows it diverges from what
    its suffix, one word shorter, predicts: by over ``min_gain`` nats in all for each
    different token that follows. It is tried if that suffix is in the tree and the
    context without its last word was tried, too (or is the root). Contexts may be of any
    length; the tree is complete when none can grow. Each token gets its probability
    from the longest context in the tree, smoothed with the shorter ones': the more
    different tokens follow, the more weight these have. A token that follows the suffix
    only once in training tells nothing about the longer context: it counts as one more
    different token there, but gets its probability from the suffix.

    A task holds one portion of ``portion_tokens`` tokens, or the counts of one part of all
    stretches, of which there is one for each ``part_bytes`` of text. Every portion writes
    to every part, so raise both for corpora of many terabytes, as far as memory allows.
    Neither changes the scores.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "text-scores")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with _shuffles_removed(spark):
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        parts = max(LEAST_PARTS, size // part_bytes)
        buckets = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // part_bytes), 100_000)
        total, length = _grow_tree(docs, folder, parts, buckets, portion_tokens, min_count, min_gain)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            known, base, tree = _unpacked(row["documents"], float).reshape(3, -1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": held_out(row["doc_ids"]),
                "n_tokens": _unpacked(row["lengths"], np.int64), "n_known": known.astype(np.int64),
                "base_log": base, "tree_log": tree})

    to_log10 = 1 / np.log(10)
    texts = (spark.read.schema(TEXTS).parquet(f"{folder}/portions/kind=texts")
             .select("portion", "doc_ids", "lengths"))
    sums = spark.read.schema(STATE).parquet(f"{folder}/level_{length}").select("portion", "documents")
    return texts.join(sums, "portion").mapInArrow(results, RESULT).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_log") * to_log10).alias("base_score"),
        (F.col("tree_log") * to_log10).alias("score"))
