"""Token counts of texts, with a stored cache so that no text is encoded twice."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.byte_pairs import TokenEncoder
from tallyline.session import new_work_dir

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(content: str) -> str:
    """The digest that names a tokenizer file's content in the cache."""
    return hashlib.sha256(content.encode()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None,
                 limit: int = 512) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its text's size and token count.

    The cache holds one count per tokenizer version and SHA-256 of a text.
    Texts that it lacks are encoded once, however many rows share them, and
    appended. ``cache_dir`` is a folder on shared storage to keep between runs;
    without one, the cache serves this run only.

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens), a row for each input row, repeated rows included. A
    null text counts as empty and has no tokens; a null doc_id stays null.
    Other columns are left out.
    """
    spark = docs.sparkSession
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    version = tokenizer_version(content)
    cache_dir = cache_dir or new_work_dir(spark, "token-counts")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keyed = texts.select("doc_id", digest, F.octet_length("text").cast("long").alias("n_bytes"))

    # One row stands for each missing text: only those rows' texts are moved and encoded.
    chosen = (keyed.groupBy("digest").agg(F.min("doc_id").alias("chosen_id"))
              .join(_cached(spark, cache_dir, version), "digest", "left_anti")
              .withColumnRenamed("digest", "chosen_digest"))
    missing = (texts.select("doc_id", "text", digest)
               .join(chosen.hint("shuffle_hash"),
                     F.col("doc_id").eqNullSafe(F.col("chosen_id"))
                     & (F.col("digest") == F.col("chosen_digest")), "left_semi")
               .select("digest", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(content)
        for batch in batches:
            counts = [len(encoder.ids(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()),
                 batch.column("digest").cast(pa.binary()), pa.array(counts, pa.int64())],
                ["tokenizer", "digest", "n_tokens"])

    (missing.mapInArrow(encode, CACHE_SCHEMA).dropDuplicates(["digest"])
     .write.mode("append").parquet(cache_dir))
    return (keyed.join(_cached(spark, cache_dir, version), "digest")
            .select("doc_id", "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))


def _cached(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """The counts stored for one tokenizer version; none if nothing is stored yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    return (spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
            .filter(F.col("tokenizer") == version)
            .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
