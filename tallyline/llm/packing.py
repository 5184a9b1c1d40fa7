"""Packing documents into as few token sequences of a fixed length as possible.

The histogram of piece lengths is small however large the corpus is. The packing
is planned on it, and the pieces are then dealt to the plan in Spark.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.byte_pairs import TokenEncoder
from tallyline.session import new_work_dir

#: Piece lengths of one sequence, longest first.
Configuration = tuple[int, ...]

#: Columns of the cut pieces and of the result.
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, nth long"
PLACES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
          "sequence_id long, offset long")


def best_fillings(prices: np.ndarray) -> list[int]:
    """Knapsack: for each room, the last length of the filling that is worth most.

    ``prices[length]`` is the worth of one piece. A length of price 0 stands for
    space left empty.
    """
    size = len(prices) - 1
    worth, last = np.zeros(size + 1), [0] * (size + 1)
    for room in range(1, size + 1):
        totals = worth[room - 1::-1] + prices[1:room + 1]
        best = int(totals.argmax())
        worth[room], last[room] = totals[best], best + 1
    return last


def fractional_plan(demand: np.ndarray, rounds: int = 40, step: float = 0.5,
                    rate: float = 0.05) -> dict[Configuration, float]:
    """How often to use which configuration, in fractions, to meet ``demand[length]``.

    This is the configuration linear program (fewest sequences that hold every
    length as often as demanded) solved by multiplicative weights. A length's
    price starts at its share of a sequence, long ones at somewhat more, as they
    are harder to place. In each round a knapsack finds the
    worthiest configuration around every length still in demand, which is used
    for ``step`` of what it can serve. Then the prices of lengths that lag
    behind rise by a factor, and the others fall. Lengths of which less than
    one piece is left drop out.
    """
    size = len(demand) - 1
    left, asked = demand.astype(float), demand > 0
    prices = (np.arange(size + 1) / size) ** 1.2
    plan: dict[Configuration, float] = defaultdict(float)
    for _ in range(rounds):
        offered = np.where(left >= 1, prices, 0)
        last = best_fillings(offered)
        for longest in np.flatnonzero(offered)[::-1].tolist():
            pieces, room = Counter([longest]), size - longest
            while room:
                if offered[last[room]]:
                    pieces[last[room]] += 1
                room -= last[room]
            times = step * min(left[length] / n for length, n in pieces.items())
            plan[tuple(sorted(pieces.elements(), reverse=True))] += times
            for length, n in pieces.items():
                left[length] -= times * n
        share = left[asked] / demand[asked]
        prices[asked] *= np.exp(rate * (share - share.mean()))
    return plan


def best_fit(demand: np.ndarray) -> Counter[Configuration]:
    """Best fit, longest pieces first, with all pieces of a length placed together."""
    size = len(demand) - 1
    by_room: list[Counter[Configuration]] = [Counter() for _ in range(size + 1)]
    for length in np.flatnonzero(demand)[::-1].tolist():
        left = int(demand[length])
        while left and (room := next((r for r in range(length, size) if by_room[r]), None)):
            held, times = by_room[room].popitem()
            used = min(times, left)
            if times > used:
                by_room[room][held] = times - used
            by_room[room - length][(*held, length)] += used
            left -= used
        full, rest = divmod(left, size // length)
        if full:
            n = size // length
            by_room[size - n * length][(length,) * n] += full
        if rest:
            by_room[size - rest * length][(length,) * rest] += 1
    return sum(by_room, Counter())


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Configurations and their numbers, which hold each length exactly ``demand`` times.

    The fractional plan is rounded down; what that leaves is packed by best fit.
    """
    left, plan = demand.copy(), Counter()
    for configuration, times in fractional_plan(demand).items():
        if int(times):
            plan[configuration] += int(times)
            np.subtract.at(left, list(configuration), int(times))
    return plan + best_fit(left)


class _Places:
    """Where the n-th piece of each length goes: a sequence and an offset in it."""

    def __init__(self, plan: Counter[Configuration]) -> None:
        rows, next_rank, sequence = [], Counter(), 0
        for configuration, times in plan.items():
            offset = 0
            for length, n in sorted(Counter(configuration).items()):
                rows.append((length, next_rank[length], n, sequence, offset))
                next_rank[length] += n * times
                offset += n * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.each, self.sequence, self.offset = table.T
        self.key = self._key(self.length, self.first)

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 48) + rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self._key(length, rank), "right") - 1
        copy, nth = np.divmod(rank - self.first[at], self.each[at])
        return self.sequence[at] + copy, self.offset[at] + nth * length


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, size: int, separator: int) -> DataFrame:
    """Each document's token ids and a closing ``separator``, in pieces of at most ``size``.

    ``nth`` numbers the pieces of one length within a ``block`` (a task).
    """
    content = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, seen = TokenEncoder(content), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), separator).astype("<u4")
                ends = [*range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                    length = end - start
                    rows.append((doc_id, piece, start, length,
                                 zlib.crc32(ids[start:end].tobytes()), block, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), [pa.int64(), pa.int32(), *[pa.int64()] * 5])],
                [field.split()[0] for field in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048,
                   separator: int = 0) -> DataFrame:
    """Place all documents (doc_id, text) in sequences of at most ``size`` tokens.

    A document is its token ids and ``separator``; a null or empty text is the
    separator alone. Only documents longer than a sequence are cut, into full
    pieces after a first one that may be shorter. Repeated rows are documents of
    their own, and a null doc_id stays null. Other columns are left out.

    Returns a row for each piece: doc_id, piece (from 0), start (the document's
    ids before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id and offset, the piece's place there. The driver holds
    the plan: up to 40 configurations for each length, whatever the corpus.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "pieces")
    cut_into_pieces(docs, tokenizer_file, size, separator).write.parquet(folder)
    pieces = spark.read.parquet(folder)

    counts = pieces.groupBy("block", "length").count()
    demand = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        demand[row.length] = row.n
    places = _Places(plan_sequences(demand))

    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select("block", "length",
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("nth").to_numpy() + batch.column("before").to_numpy()
            found = places.find(batch.column("length").to_numpy(), rank)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], *map(pa.array, found)],
                [field.split()[0] for field in PLACES.split(", ")])

    return (pieces.join(before, ["block", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", "nth", "before")
            .mapInArrow(place, PLACES))
