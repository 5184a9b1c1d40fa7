"""Every operator takes nulls, empty and long texts, repeated rows, other columns and no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyline.llm.cotraining import classify_quality
from tallyline.llm.embedding_links import link_embeddings
from tallyline.llm.license_scan import find_licenses
from tallyline.llm.packing import pack_documents
from tallyline.llm.piece_encoding import decode_pieces, encode_pieces
from tallyline.llm.quality_rules import judge_quality
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.simhash import near_copies
from tallyline.llm.suffix_tree_model import score_texts
from tallyline.llm.token_counts import count_tokens

#: Names that the operators use for columns of their own.
TAKEN = ["row", "ids", "runs", "score", "kept", "bits", "n_words", "digest", "text_key", "good",
         "length", "word", "document", "sample_id", "trusted_id", "chosen_id"]

OPERATORS = {
    "token counts": lambda d, labels, t: count_tokens(d, f"{t}/byte_bpe_50k.json"),
    "pieces": lambda d, labels, t: decode_pieces(
        encode_pieces(d, f"{t}/piece_bpe_32k.model"), f"{t}/piece_bpe_32k.model"),
    "near-copies": lambda d, labels, t: near_copies(d),
    "passages": lambda d, labels, t: remove_repeated_passages(d),
    "rules": lambda d, labels, t: judge_quality(d, labels.filter("good")),
    "scores": lambda d, labels, t: score_texts(d),
    "licenses": lambda d, labels, t: find_licenses(d),
    "classifier": lambda d, labels, t: classify_quality(d, labels),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_keep_their_place(spark, documents, tokenizer_dir, prose, name):
    texts = [None, "", " \n\t", "a", "a", prose(1, 20_000), prose(2, 90), "é ☃   <|endoftext|>"]
    docs = documents(texts + [None, "a"], [0, 1, 2, 3, 3, 4, 5, 6, None, None])
    docs = docs.withColumns({column: F.lit("other") for column in TAKEN})
    labels = spark.createDataFrame([(4, True), (5, False), (None, True), (6, None)],
                                   "doc_id long, good boolean")
    found = OPERATORS[name](docs, labels, tokenizer_dir)
    ids = found.select("row.doc_id" if "row" in found.columns else "doc_id").collect()
    assert sorted(str(row.doc_id) for row in ids) == sorted(
        ["0", "1", "2", "3", "3", "4", "5", "6", "None", "None"])
    if "row" in found.columns:
        assert {row.word for row in found.select("row.word").collect()} == {"other"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(spark, documents, tokenizer_dir, name):
    docs = documents(["a"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    assert OPERATORS[name](docs, labels, tokenizer_dir).collect() == []


def test_packing_takes_odd_rows_and_no_rows(documents, tokenizer_dir):
    docs = documents([None, "", "a b", "a b"], [0, 1, None, 2]).withColumn("length", F.lit("x"))
    pieces = pack_documents(docs, f"{tokenizer_dir}/byte_bpe_50k.json").collect()
    assert sorted((str(p.doc_id), p.length) for p in pieces) == [
        ("0", 1), ("1", 1), ("2", 3), ("None", 3)]
    assert pack_documents(docs.limit(0), f"{tokenizer_dir}/byte_bpe_50k.json").collect() == []


def test_unusable_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]),
            (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0]), (None, [0.0, 1.0]), (9, []),
            (10, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in link_embeddings(vectors.withColumn("copies", F.lit(0))).collect()}
    assert {i: found.pop(i) for i in (1, 2, 3)} == {1: (2, 1, True), 2: (2, 1, False),
                                                    3: (2, 1, False)}
    assert found.pop(None) == (0, None, False)
    assert found == {i: (0, i, True) for i in found} and len(found) == 7
    assert link_embeddings(vectors.limit(0)).collect() == []
