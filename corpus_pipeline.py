"""From raw documents to packed token sequences for language-model training.

Each stage takes the documents that the stage before it kept. Run all of them with
``run``, or one with its function from ``STAGES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.cotraining import classify_quality
from tallyline.llm.packing import pack_documents
from tallyline.llm.quality_rules import judge_quality
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.simhash import near_copies
from tallyline.session import new_work_dir, table_path


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    trusted = queries.trusted_documents(_labels(spark, data_dir))
    return judge_quality(docs, trusted).filter("kept").select("row.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are good more likely than not."""
    labels = queries.good_or_not(_labels(spark, data_dir))
    return classify_quality(docs, labels).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so missing or shared ids cost no
    document. A row without a doc_id stays only if its whole group has none.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_copies(docs.select(key.alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id").distinct()
    first = (docs.select(key.alias("key"), "doc_id").join(groups, "key")
             .groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "key")).alias("first"))
             .select("first.key"))
    return (docs.select(F.struct("*").alias("row"), key.alias("key"))
            .join(first.hint("shuffle_hash"), "key", "left_semi")
            .dropDuplicates(["key"]).select("row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of earlier ones; those left without words go."""
    cut = remove_repeated_passages(docs).filter("n_removed = 0 OR n_removed < n_words")
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept_text")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("kept_text").cast("long"))
           .otherwise(F.col("row.n_chars"))}
    return cut.select(*[new.get(name, F.col(f"row.`{name}`")).alias(name)
                        for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2048."""
    return pack_documents(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces.

    What a stage returns is written to the shared work folder and read by the next.
    """
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
