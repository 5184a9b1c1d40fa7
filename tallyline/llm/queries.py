"""The operators of this package over whole stored tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.chat_format import collect_turns, format_chats, read_chats
from tallyline.llm.cotraining import classify_quality
from tallyline.llm.embedding_links import link_embeddings
from tallyline.llm.license_scan import find_licenses
from tallyline.llm.packing import pack_documents
from tallyline.llm.periodic_runs import collapse_runs
from tallyline.llm.piece_encoding import encode_pieces
from tallyline.llm.quality_rules import judge_quality
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.simhash import near_copies
from tallyline.llm.suffix_tree_model import score_texts
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.vector_codes import compress_vectors
from tallyline.session import new_work_dir, table_path

#: A byte-level pair encoder of 50,257 tokens.
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: A SentencePiece model of 32,000 pieces.
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over 512."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: 3-word shingles, 2 bits apart at most."""
    return near_copies(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def words_digest(text: Column) -> Column:
    """The SHA-256 of a text's words, joined by single spaces."""
    spaced = F.translate(text, "\t\n\v\f\r", " " * 5)
    return F.sha2(F.trim(F.regexp_replace(spaced, " {2,}", " ")), 256)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    left = remove_repeated_passages(_table(spark, data_dir, "documents"), length=50)
    return left.select("row.doc_id", "n_words", "n_removed",
                       words_digest(F.col("kept_text")).alias("kept_sha256"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that people found good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document, and whether to keep it."""
    judged = judge_quality(_table(spark, data_dir, "documents"),
                           trusted_documents(_table(spark, data_dir, "labels")))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "ratio")


def good_or_not(labels: DataFrame) -> DataFrame:
    """Labels for the classifier: a good document is of high quality and not toxic."""
    return labels.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether to keep it."""
    scored = classify_quality(_table(spark, data_dir, "documents"),
                              good_or_not(_table(spark, data_dir, "labels")))
    return scored.select("row.doc_id", "text_score", "page_score", "score", "kept")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability under a suffix tree and under word counts."""
    return score_texts(_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all embeddings that are linked by a cosine of 0.9 or more."""
    return link_embeddings(_table(spark, data_dir, "embeddings"), cosine=0.9)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they give back its text."""
    encoded = encode_pieces(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select("row.doc_id", "ids", F.size("ids").alias("n_pieces"), "lossless")


def word_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: how many, the one that repeats most, and digests.

    The run of the greatest length in periods is given with its start, length, period and
    that figure in thousandths; of equal ones, the first with the smallest period.
    """
    found = collapse_runs(docs, min_length=6, min_repeats=4)
    most = F.array_max(F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("times"), (-run["start"]).alias("start"),
        (-run["period"]).alias("period"), run["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return (found.select("row.doc_id", F.size("runs").cast("long").alias("n_runs"),
                         most.alias("most"), F.sha2(listed, 256).alias("runs_sha256"),
                         words_digest(F.col("collapsed_text")).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("most.start")).alias("start"), "most.length",
                    (-F.col("most.period")).alias("period"),
                    F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """Every conversation formatted for training and read back: sizes and digests.

    ``turns`` has a row for each turn. Digests are of all turns' roles and texts, and of
    the text that a model learns to write.
    """
    chats = read_chats(format_chats(collect_turns(turns)))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(
        turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return chats.select("row.conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(told, 256).alias("turns_sha256"),
                        F.length("learned_text").cast("long").alias("loss_chars"),
                        F.sha2("learned_text", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes in hex, with its error and that of all with its label."""
    codes = compress_vectors(_table(spark, data_dir, "embeddings"))
    folder = new_work_dir(spark, "vector-codes")
    (codes.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error")
     .write.parquet(f"{folder}/codes"))
    coded = spark.read.parquet(f"{folder}/codes")
    (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
     .write.parquet(f"{folder}/labels"))
    labels = spark.read.parquet(f"{folder}/labels").withColumnRenamed("label", "of_label")
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(codes.codebooks_sha256()).alias("codebooks_sha256")))
