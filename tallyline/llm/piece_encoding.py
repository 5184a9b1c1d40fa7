"""SentencePiece encoding and decoding for whole batches of texts at a time.

All pieces are found in a batch by one suffix array. The matches then form the
edges of a graph over text positions, in which the encoding is a path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyline.llm.words import text_groups, utf8, with_row

SPACE = "▁"
#: No piece joins a visible character to a following space, so texts are cut there.
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
GROUP_BYTES = 800_000
#: Rows decoded at a time.
DECODED_ROWS = 500
NONE, UNKNOWN = -1, -2
NEVER = np.int64(1) << 40


@dataclass
class Pieces:
    """The pieces of a pair-merging model, single characters first, then in order of merging.

    ``left`` and ``right`` are the halves that each piece was last merged from (a
    character: itself). ``pairs`` holds every two pieces that merge, as one sorted
    number, and ``merged`` what they give.
    """

    text: list[str]
    ids: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        library = SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(library.get_piece_size())
                  if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i)
                          or library.is_unused(i))]
        piece, score = library.id_to_piece, library.get_score
        usable.sort(key=lambda i: (len(piece(i)) > 1, -score(i), i))
        text = [piece(i) for i in usable]
        if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in text):
            raise ValueError("pieces that span words aren't supported")
        rank = {t: r for r, t in enumerate(text)}
        halves, kept = [], []
        for r, t in enumerate(text):
            parts = [rank.get(c, NONE) for c in t]
            last = (r, r)
            while len(parts) > 1:
                found = [(rank.get(text[a] + text[b], len(text)), i) for i, (a, b)
                         in enumerate(zip(parts, parts[1:])) if min(a, b) >= 0]
                best, at = min(found, default=(len(text), 0))
                if best == len(text):
                    break
                last = parts[at], parts[at + 1]
                parts[at:at + 2] = [best]
            halves.append(last)
            kept.append(parts == [r])
        pairs = sorted((rank[t[:i]] << 20 | rank[t[i:]], r) for r, t in enumerate(text)
                       for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank)
        pairs = np.array(pairs, np.int64).reshape(-1, 2)
        left, right = np.array(halves, np.int64).reshape(-1, 2).T
        byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        text = [t if k else "" for t, k in zip(text, kept)]  # never the result of merging
        return cls(text, np.array(usable), left, right, *pairs.T, np.array(byte_ids))

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces a and b as they are where b follows a.

        Both are taken apart again, the later merge first. If the parts that touch
        could merge before what has been undone so far, a or b would not exist.
        """
        apart = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[at], b[at], np.full(len(at), NEVER)
        while len(at):
            key = a << 20 | b
            slot = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = np.where(self.pairs[slot] == key, self.merged[slot], NEVER)
            clash = joined < limit
            apart[at[clash]] = False
            whole_a, whole_b = self.right[a] == a, self.left[b] == b
            undo_a = ~whole_a & ((a > b) | whole_b)
            more = ~clash & ~(whole_a & whole_b)
            limit = np.where(undo_a, a, b + 1)[more]
            a, b = (np.where(undo_a, self.right[a], a)[more],
                    np.where(undo_a, b, self.left[b])[more])
            at = at[more]
        return apart


class BatchEncoder:
    """Encodes segments of normalised text; every segment stands for itself."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces.text), default=1)
        letters = sorted({c for text in pieces.text for c in text})
        self.code = np.zeros(0x110000, np.int64)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        #: The characters of all pieces, a column each, 0 after their ends.
        self.letters = np.zeros((self.longest, len(pieces.text)), np.int64)
        for column, text in enumerate(pieces.text):
            self.letters[:len(text), column] = self.code[[ord(c) for c in text]]

    def _matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of all occurrences of all pieces, by a suffix array of ``codes``."""
        present = np.unique(codes)
        dense = np.zeros(int(self.code.max()) + 1, np.int64)
        dense[present] = np.arange(len(present))  # 0: no piece has this character
        bits = max(1, int(len(present)).bit_length())
        per_key = 63 // bits
        n_keys = -(-self.longest // per_key)
        text = np.r_[dense[codes], np.zeros(n_keys * per_key, np.int64)]

        def packed(values: Iterable[np.ndarray]) -> np.ndarray:
            key = np.int64(0)
            for value in values:
                key = key << bits | value
            return key

        n = len(codes)
        keys = [packed(text[k * per_key + i:][:n] for i in range(per_key))
                for k in range(n_keys)]
        suffixes = np.lexsort(keys[::-1])
        keys = [key[suffixes] for key in keys]

        letters = dense[self.letters]
        wanted = np.flatnonzero((self.letters[0] > 0)
                                & ((letters > 0) | (self.letters == 0)).all(0))
        bounds = []
        for fill in (0, (1 << bits) - 1):
            rows = np.full((n_keys * per_key, len(wanted)), fill, np.int64)
            rows[:self.longest] = np.where(self.letters > 0, letters, fill)[:, wanted]
            target = [packed(rows[k * per_key:(k + 1) * per_key]) for k in range(n_keys)]
            low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), n)
            while (low < high).any():
                middle = np.minimum((low + high) // 2, n - 1)
                smaller, equal = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for key, aim in zip(keys, target):
                    smaller |= equal & (key[middle] < aim)
                    equal &= key[middle] == aim
                smaller = (smaller | (equal & (fill > 0))) & (low < high)
                low, high = np.where(smaller, middle + 1, low), np.where(smaller, high, middle)
                high = np.maximum(high, low)
            bounds.append(low)
        n_found = bounds[1] - bounds[0]
        nth = np.arange(n_found.sum()) - np.repeat(np.cumsum(n_found) - n_found, n_found)
        return (suffixes[np.repeat(bounds[0], n_found) + nth],
                np.repeat(wanted, n_found))

    def encode(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments in a row, and where each segment's start (and the end)."""
        points = np.frombuffer("\0".join([*segments, ""]).encode("utf-32-le"), np.uint32)
        codes = self.code[points]
        sizes = np.array([len(segment) for segment in segments], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        size_of = np.array([len(text) for text in self.pieces.text])

        start, piece = self._matches(codes)
        inside = np.ones(len(codes), bool)
        inside[begins + sizes] = False
        unknown = np.flatnonzero((codes == 0) & inside)
        start = np.concatenate([start, unknown])
        piece = np.concatenate([piece, np.full(len(unknown), UNKNOWN)])
        place = start - np.repeat(begins, sizes + 1)[start]
        if len(place) and place.max() < 1 << 16:
            place = place.astype(np.uint16)  # sorts much faster
        order = np.argsort(place, kind="stable")
        start, piece = start[order], piece[order]
        end = start + np.where(piece == UNKNOWN, 1, size_of[piece])

        # The piece that ends the encoding of all text before a position.
        before = np.full(len(codes) + 1, NONE)
        edges = np.r_[0, np.cumsum(np.bincount(place))] if len(place) else np.zeros(1, int)
        for one, two in zip(edges, edges[1:]):
            now = slice(one, two)
            fits = self.pieces.stay_apart(before[start[now]], piece[now])
            before[end[now][fits]] = piece[now][fits]

        found: list[tuple[np.ndarray, np.ndarray]] = []
        at, segment = begins + sizes, np.arange(len(segments))
        while len(at):
            open_ones = at > begins[segment]
            at, segment = at[open_ones], segment[open_ones]
            last = before[at]
            at = at - np.where(last == UNKNOWN, 1, size_of[last])
            found.append((segment, np.where(last == UNKNOWN, -1 - points[at].astype(np.int64),
                                            self.pieces.ids[last])))
        none = np.zeros(0, np.int64)
        owner = np.concatenate([none, *(pair[0] for pair in found[::-1])])
        ids = np.concatenate([none, *(pair[1] for pair in found[::-1])])
        order = np.argsort(owner, kind="stable")
        owner, ids = owner[order], ids[order]
        if (ids < 0).any():  # characters without a piece are spelled in bytes
            spelled = [self.pieces.byte_ids[list(chr(-1 - x).encode())] if x < 0 else [x]
                       for x in ids.tolist()]
            owner, ids = np.repeat(owner, [len(x) for x in spelled]), np.concatenate(spelled)
        return ids, np.r_[0, np.cumsum(np.bincount(owner, minlength=len(segments)))]


def _gathered(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The ranges of ``values`` named in ``chosen`` one after another, and where each ends."""
    sizes = np.diff(starts)[chosen]
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0)
                  + np.repeat(starts[chosen] - ends + sizes, sizes)], ends


def _segments(text: str) -> list[str]:
    """The segments of a normalised text."""
    if SPACE + SPACE in text or "\0" in text:
        return SEGMENT.findall(text)
    segments = text.replace(SPACE, f"\0{SPACE}").split("\0")  # as above, but faster
    return segments if segments[0] else segments[1:]


class _Numbers(dict):
    """Numbers segments in the order in which they are first met."""

    def __missing__(self, segment: str) -> int:
        number = self[segment] = len(self)
        return number


class Spelling:
    """Gives the texts that ids stand for."""

    def __init__(self, library: SentencePieceProcessor) -> None:
        self.pieces = pa.array([
            b"" if library.is_control(i) else bytes([int(library.id_to_piece(i)[3:5], 16)])
            if library.is_byte(i) else library.id_to_piece(i).replace(SPACE, " ").encode()
            for i in range(library.get_piece_size())], pa.binary())
        # The encoder puts a space before each text if the model asks for it.
        self.added = len(library.normalize("a")) - 1

    def texts(self, ids: pa.ListArray) -> list[bytes]:
        ends = np.cumsum(ids.value_lengths().fill_null(0))
        spelled = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                           self.pieces.take(ids.flatten()))
        return [text[self.added:] for text in pc.binary_join(spelled, b"").to_pylist()]


class SegmentIds:
    """The ids of segments met so far, each encoded once."""

    #: Segments kept at most; the store starts anew beyond.
    LIMIT = 400_000

    def __init__(self, pieces: Pieces) -> None:
        self.encoder = BatchEncoder(pieces)
        self.clear()

    def clear(self) -> None:
        self.number = _Numbers()
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised texts in a row, and where each text's start (and the end)."""
        if len(self.number) > self.LIMIT:
            self.clear()
        number, known = self.number, len(self.number)
        documents = [list(map(number.__getitem__, _segments(text))) for text in texts]
        ids, starts = self.encoder.encode(list(islice(number, known, None)))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        ids, ends = _gathered(self.ids, self.starts,
                              np.fromiter(chain.from_iterable(documents), np.int64))
        last = np.cumsum([0, *map(len, documents)])
        return ids, np.r_[0, ends][last]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Each row of ``docs`` (doc_id, text, ...) as ``row``, with its text's ``ids``.

    The ids are those that the ``sentencepiece`` library gives for a model of the
    pair-merging kind, without begin and end. Null and empty texts have none.
    ``lossless`` tells whether they decode to the text again. Repeated rows stay,
    and extra columns stay inside ``row``.
    """
    model = Path(model_file).read_bytes()
    pieces = Pieces.load(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, segments = SentencePieceProcessor(model_proto=model), SegmentIds(pieces)
        spelling = Spelling(library)
        for batch in batches:
            texts = utf8(pc.struct_field(batch.column("row"), "text"))
            for part in text_groups(texts, GROUP_BYTES):
                ids, starts = segments.of(library.normalize([t.decode() for t in texts[part]]))
                ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                lossless = [a == b for a, b in zip(spelling.texts(ids), texts[part])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(part.start, len(ids)), ids, pa.array(lossless)],
                    ["row", "ids", "lossless"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(encode, with_row(rows, "ids array<int>, lossless boolean"))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Each row of ``encoded`` (row, ids, ...) with the text that its ids stand for, as ``decoded``.

    Null ids decode to an empty text, and bytes that form no character to U+FFFD.
    """
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = Spelling(SentencePieceProcessor(model_proto=model))
        for batch in batches:
            for first in range(0, len(batch), DECODED_ROWS):
                part = batch.slice(first, DECODED_ROWS)
                texts = [text.decode(errors="replace") for text in spelling.texts(part.column("ids"))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["row", "ids", "decoded"])

    return encoded.select("row", "ids").mapInArrow(
        decode, with_row(encoded, "ids array<int>, decoded string"))
