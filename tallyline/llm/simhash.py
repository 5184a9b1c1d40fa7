"""Near-copies of texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.components import connected_components
from tallyline.llm.words import utf8
from tallyline.session import new_work_dir

SEED = 42
#: The lowest bit of each byte of a 64-bit number.
LOW_BITS = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number with each bit set that over half of ``hashes`` set."""
    counts = np.zeros((8, 8), np.int64)
    for shift in range(8):
        bits = (hashes >> np.uint64(shift)) & LOW_BITS
        for first in range(0, len(bits), 255):  # each byte counts to 255 at most
            total = np.array([bits[first:first + 255].sum(dtype=np.uint64)], "<u8")
            counts[:, shift] += total.view(np.uint8)
    set_bits = (counts > len(hashes) / 2).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, axis=1, bitorder="little").tobytes(), "little")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, letters A to Z taken as lower case.

    Shingles count as often as they occur. A text with fewer words is one
    shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs]
    return majority_bits(np.array(hashes, np.uint64))


def with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint as a signed 64-bit number, for each row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle_words)
                               for text in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(compute, "doc_id long, bits long"))


def _shared_bytes(a: Column, b: Column) -> Column:
    """At how many of the eight byte positions two fingerprints agree."""
    differing = a.bitwiseXOR(b)
    return reduce(Column.__add__, (
        F.when(differing.bitwiseAND(F.lit(_mask([position]))) == 0, 1).otherwise(0)
        for position in range(8)))


def _mask(positions: list[int] | tuple[int, ...]) -> int:
    """A signed 64-bit number with all bits of these bytes set."""
    return int.from_bytes(bytes(255 * (i in positions) for i in range(8)), "little", signed=True)


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a < b of distinct values in ``bits`` that differ in 1 to ``max_bits`` bits.

    At least 8 - ``max_bits`` of a pair's bytes agree. The inverted index
    therefore posts each fingerprint under every choice of that many positions
    with their bytes, rather than under single bytes, whose lists would hold a
    share of the whole corpus. A pair that meets is counted and then verified.

    Postings are sorted and merged, never sent to every task: Spark takes them for as
    small as the fingerprints, and would collect all of them on the driver.
    """
    needed = 8 - max_bits
    postings = fingerprints.select("bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(_mask(kept))) for kept in combinations(range(8), needed)
    ])).alias("positions", "bytes"))
    a, b = postings.alias("a"), postings.alias("b")
    one, two = F.col("a.bits"), F.col("b.bits")
    return a.join(b.hint("merge"), (F.col("a.positions") == F.col("b.positions"))
                  & (F.col("a.bytes") == F.col("b.bytes")) & (one < two)
                  & (_shared_bytes(one, two) >= needed)
                  & (F.bit_count(one.bitwiseXOR(two)) <= max_bits)
                  ).select(one.alias("a"), two.alias("b"))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each row's fingerprint (16 hex digits) and the group of near-copies it is in.

    Rows link when their fingerprints differ in ``max_bits`` bits or fewer.
    ``component_id`` is the smallest doc_id that links reach, the row's own
    included. Null and empty texts have fingerprint 0 and link like all others.
    Repeated rows stay and share a group. A null doc_id stays null and names no
    group unless all of its group's are null. Other columns are left out.

    Only distinct fingerprints are compared, each with at most as many others
    as there are bit patterns that close, so copies cost no pairs.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "fingerprints")
    with_fingerprints(docs, shingle_words).write.parquet(folder)
    rows = spark.read.parquet(folder)
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(close_pairs(distinct, max_bits))
    members = (distinct.join(groups, distinct.bits == groups.id, "left")
               .select("bits", "smallest", F.coalesce("component", "bits").alias("component")))
    names = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return (rows.join(members.join(names, "component").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))
