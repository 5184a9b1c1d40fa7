"""Stretches of a text that say the same words over and over, found and collapsed."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.words import WordHashes, text_groups, utf8, with_row

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
FOUND = ("runs array<struct<start:long,length:long,period:long>>, n_words long, "
         "n_dropped long, collapsed_text string")


def _stretch_ranks(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for 1, 2, 4, ... symbols a rank for each place.

    Two places have one rank if the same symbols follow, as many as the rank is for. The
    last ranks differ everywhere, and are the inverse suffix array. Only places whose
    stretch is still repeated are sorted again. A repeated stretch must end before the
    array does, which holds if each text ends with a symbol of its own.
    """
    order = np.argsort(symbols, kind="stable")
    key = symbols[order]
    slots = np.arange(len(order))
    ranks = [np.empty(len(order), np.int32)]
    width = 1
    while True:
        first = np.r_[True, key[1:] != key[:-1]]
        ranks[-1][order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        slots = slots[~(first & np.r_[first[1:], True])]
        if not len(slots):
            return order, ranks
        places = order[slots]
        key = (ranks[-1][places].astype(np.int64) << 32) | ranks[-1][places + width]
        sorting = np.argsort(key, kind="stable")
        order[slots], key = places[sorting], key[sorting]
        ranks.append(ranks[-1].copy())
        width *= 2


def _common(ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray,
            backwards: bool = False) -> np.ndarray:
    """How many symbols from two places on, or up to them, are the same."""
    shared = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        width = 1 << level
        if backwards:
            a, b = left - shared - width, right - shared - width
            same = (a >= 0) & (b >= 0)
            same[same] = ranks[level][a[same]] == ranks[level][b[same]]
        else:
            same = ranks[level][left + shared] == ranks[level][right + shared]
        shared[same] += width
    return shared


def _interval_edges(depths: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each split ``at``, the last one before it that isn't deeper, and the next shallower one."""
    minima = [depths]
    while (span := 1 << len(minima)) <= len(depths) and minima[-1].any():
        minima.append(np.minimum(minima[-1][:-(span // 2)], minima[-1][span // 2:]))
    depth, before, after = depths[at], at - 1, at + 1
    for level in range(len(minima) - 1, -1, -1):
        span, least = 1 << level, minima[level]
        start = before - span + 1
        deeper = (start >= 0) & (least[np.maximum(start, 0)] > depth)
        before = before - span * deeper
        inside = after < len(least)
        deeper = inside & (least[np.where(inside, after, 0)] >= depth)
        after = after + span * deeper
    return before, after


def _final_squares(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each place from which the same stretch follows twice, but not a symbol longer; its length.

    Suffixes that share exactly so many symbols lie on both sides of a split of an LCP
    interval of that depth. For each suffix on the smaller side, the inverse suffix
    array tells whether the one a stretch ahead or behind lies on the other side.
    """
    depths = np.zeros(len(order) + 1, np.int64)
    repeated = 1 + np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    depths[repeated] = _common(ranks, order[repeated - 1], order[repeated])
    low, high = _interval_edges(depths, repeated)
    left_smaller = repeated - low <= high - repeated
    first = np.where(left_smaller, low, repeated)
    size = np.where(left_smaller, repeated - low, high - repeated)
    other_low = np.where(left_smaller, repeated, low)
    other_high = np.where(left_smaller, high, repeated)

    split = np.repeat(np.arange(len(repeated)), size)
    suffix = order[np.arange(len(split)) - np.repeat(np.cumsum(size) - size, size) + first[split]]
    depth = depths[repeated][split]
    starts, lengths = [], []
    for start, partner in ((suffix, suffix + depth), (suffix - depth, suffix - depth)):
        inside = partner >= 0
        slot = ranks[-1][np.where(inside, partner, 0)]
        found = inside & (slot >= other_low[split]) & (slot < other_high[split])
        starts.append(start[found])
        lengths.append(depth[found])
    return np.concatenate(starts), np.concatenate(lengths)


def _runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, ...]:
    """Start, length and smallest period of each run, by start and period."""
    order, ranks = _stretch_ranks(symbols)
    square, period = _final_squares(order, ranks)
    # A square at the end of its run is rotated to the left as far as the period holds.
    start = square - _common(ranks, square, square + period, backwards=True)
    length = square + 2 * period - start
    long_enough = length >= np.maximum(min_length, min_repeats * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    # Multiples of the smallest period give the same stretch again.
    sorting = np.lexsort((period, length, start))
    start, length, period = start[sorting], length[sorting], period[sorting]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][:len(start)]
    start, length, period = start[new], length[new], period[new]
    sorting = np.lexsort((period, start))
    return start[sorting], length[sorting], period[sorting]


def _kept_text(text: bytes, dropped: np.ndarray) -> bytes:
    """The text without the words that ``dropped`` marks, its other parts a space apart."""
    words = list(WORD.finditer(text))
    edges = np.flatnonzero(np.diff(np.r_[True, dropped, True]))
    return b" ".join(text[words[first].start():words[end - 1].end()]
                     for first, end in edges.reshape(-1, 2).tolist())


def collapse_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Each row of ``docs`` (text, ...) as ``row``, with the periodic runs of its words.

    A run is a stretch of words that repeats with a smallest ``period`` (words so far
    apart are the same), of ``min_length`` words and ``min_repeats`` periods at least,
    that can't be extended. ``runs`` lists them by start and period; ``start`` counts
    words from 0. ``min_repeats`` is 2 or more.

    A word is dropped if it lies in a run, after that run's first period. ``n_words``
    and ``n_dropped`` count. ``collapsed_text`` is the text itself if no word goes;
    otherwise the parts between dropped words, joined by a space. A null text is empty
    and has no runs. Rows are judged one by one, whatever their other columns hold.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        for batch in batches:
            texts = utf8(pc.struct_field(batch.column("row"), "text"))
            for group in text_groups(texts):
                hashes, starts = word_hashes.arrays([text.split() for text in texts[group]])
                n_words = np.diff(starts)
                # Every text ends with a symbol of its own. No word of one text equals another's.
                ends = starts[1:] + np.arange(len(n_words))
                document = np.repeat(np.arange(len(n_words)), n_words)
                symbols = np.empty(len(hashes) + len(n_words), np.int64)
                word_ids = np.unique(hashes, return_inverse=True)[1]
                symbols[np.arange(len(hashes)) + document] = (document << 32) + word_ids
                symbols[ends] = -1 - np.arange(len(ends))
                start, length, period = _runs(symbols, min_length, min_repeats)

                own = np.searchsorted(ends, start)
                edge = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                dropped = np.cumsum(edge)[:-1] > 0
                first = ends - n_words
                n_dropped = np.add.reduceat(dropped, first, dtype=np.int64)
                kept = [text if not n else _kept_text(text, dropped[a:b]) for text, n, a, b
                        in zip(texts[group], n_dropped.tolist(), first.tolist(), ends.tolist())]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first[own]), pa.array(length), pa.array(period)],
                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(group.start, group.stop - group.start),
                     pa.ListArray.from_arrays(
                         pa.array(np.searchsorted(own, np.arange(len(ends) + 1)).astype(np.int32)),
                         runs),
                     pa.array(n_words), pa.array(n_dropped),
                     pa.array([text.decode() for text in kept], pa.string())],
                    ["row", "runs", "n_words", "n_dropped", "collapsed_text"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(find, with_row(rows, FOUND))
