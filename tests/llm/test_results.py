"""Results against brute force, libraries, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import cotraining, embedding_links
from tallyline.llm.byte_pairs import TokenEncoder
from tallyline.llm.components import connected_components
from tallyline.llm.cotraining import classify_quality
from tallyline.llm.embedding_links import link_embeddings
from tallyline.llm.license_scan import collision_probability, find_licenses
from tallyline.llm.packing import best_fit, pack_documents, plan_sequences
from tallyline.llm.piece_encoding import decode_pieces, encode_pieces
from tallyline.llm.quality_rules import judge_quality
from tallyline.llm.repeated_passages import remove_repeated_passages
from tallyline.llm.simhash import close_pairs, near_copies
from tallyline.llm.suffix_tree_model import score_texts
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.words import WordHashes

#: Parts of texts on which tokenizers tend to differ.
PARTS = [" ", "  ", "\n", "\t", "\x85", "\xa0", "a", "B", "é", "1", "²", "!", "'s", "the", "ing",
         "<|endoftext|>", "☃", "中", "𝒳", "\r\n", "aaa", "x" * 20, "\0"]


def random_texts(n, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randrange(16))) for _ in range(n)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_are_the_librarys(tokenizer_dir, name):
    library = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    with open(f"{tokenizer_dir}/{name}", encoding="utf-8") as file:
        encoder = TokenEncoder(file.read())
    texts = random_texts(5000)
    wanted = library.encode_batch(texts, add_special_tokens=False)
    assert [encoder.ids(text).tolist() for text in texts] == [each.ids for each in wanted]


def test_a_text_of_very_many_spaces_is_encoded(documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "a" + " " * 2_000_000 + "b"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert count_tokens(documents([text]), path).first().n_tokens == len(ids)
    pieces = pack_documents(documents([text]), path).collect()
    assert sum(piece.length for piece in pieces) == len(ids) + 1


def test_token_cache_encodes_each_text_once(spark, documents, tokenizer_dir, scratch):
    file, cache = f"{tokenizer_dir}/byte_bpe_50k.json", f"{scratch}/cache"
    for texts, stored in ((["a b", "a b", "c"], 2), (["c", "d e f", None], 4)):
        rows = count_tokens(documents(texts), file, cache, limit=2).orderBy("doc_id").collect()
        assert spark.read.parquet(cache).count() == stored
    assert [(r.n_bytes, r.n_tokens, r.over_limit) for r in rows] == [
        (1, 1, False), (5, 3, True), (0, 0, False)]


def test_pieces_are_the_librarys_and_decode(documents, tokenizer_dir):
    model = f"{tokenizer_dir}/piece_bpe_32k.model"
    texts = random_texts(3000, seed=1)
    rows = decode_pieces(encode_pieces(documents(texts), model), model).collect()
    library = SentencePieceProcessor(model_file=model)
    assert {r.row.doc_id: r.ids for r in rows} == dict(enumerate(library.encode(texts)))
    assert all(r.decoded == r.row.text for r in rows)


def _smallest_reached(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (5, None)]
    table = spark.createDataFrame(links, "a long, b long")
    found = {row.id: row.component for row in connected_components(table).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_copies_by_brute_force(documents, prose):
    rng = random.Random(5)
    texts = [None, "", "One", "one"]
    for seed in range(12):
        words = prose(seed, 300, 5000).split()
        for _ in range(12):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))

    def fingerprint(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64)
                   if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    bits = [fingerprint(text) for text in texts]
    linked = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= 2]
    assert len(linked) > 50
    wanted = _smallest_reached(range(len(bits)), linked)
    rows = near_copies(documents(texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{bits[i]:016x}", wanted[i]) for i in wanted}


def _without_repeats(texts, ids, length):
    """Words, removed words and the words left of each text, by comparing all windows."""
    first, found = {}, []
    for i, text in zip(ids, texts):
        words = (text or "").split()
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            first[window] = min(first.get(window, i), i)
    for i, text in zip(ids, texts):
        words = (text or "").split()
        kept = [True] * len(words)
        for start in range(len(words) - length + 1):
            if first[tuple(words[start:start + length])] < i:
                kept[start:start + length] = [False] * length
        found.append((i, len(words), kept.count(False), [w for w, k in zip(words, kept) if k]))
    return found


def test_passages_that_one_document_holds_several_times(documents, prose):
    texts, ids = [], []
    for case in range(20):
        block = prose(case, 120, 5000)
        passage = " ".join(block.split()[30:90])
        texts += [f"{prose(-case, 40)} {passage} {prose(case + 50, 40)}",
                  f"{block} {prose(case + 100, 30)} {block}", f"{block} another row of that document"]
        ids += [2 * case + 1, 2 * case + 2, 2 * case + 2]
    rows = remove_repeated_passages(documents(texts, ids), 50).collect()
    wanted = _without_repeats(texts, ids, 50)
    assert sorted((r.row.doc_id, r.n_words, r.n_removed, r.kept_text.split())
                  for r in rows) == sorted(wanted)
    assert [removed for _, _, removed, _ in wanted] == [0, 120, 60] * 20


def test_repeated_passages_by_brute_force(documents, prose):
    rng, length = random.Random(3), 50
    passages = [prose(100 + i, 70) for i in range(3)] + ["same " * 80]
    texts = [prose(0, 60), prose(0, 60), prose(0, 49), None]
    for seed in range(30):
        parts = [prose(seed, rng.randrange(40)), *rng.choices(passages, k=2), prose(-seed, 30)]
        cut = rng.randrange(15)
        texts.append("\n".join(" ".join(part.split()[cut:]) for part in parts))
    first, wanted = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        kept = [True] * len(words)
        for start in range(len(words) - length + 1):
            if first.setdefault(tuple(words[start:start + length]), i) < i:
                kept[start:start + length] = [False] * length
        wanted[i] = len(words), kept.count(False), [w for w, k in zip(words, kept) if k]
    rows = remove_repeated_passages(documents(texts), length).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text.split()) for r in rows} == wanted
    assert sum(removed > 0 for _, removed, _ in wanted.values()) > 20
    assert all(r.kept_text == (r.row.text or "") for r in rows if not r.n_removed)


def test_quality_figures_by_hand_and_junk_goes(spark, documents, prose):
    texts = [prose(i, 120) for i in range(60)] + [
        " ".join(f"{w}###" for w in prose(i, 120).split()) for i in range(60)]
    texts += ["A b c\nA b c\n\nA b c d #", "é ☃ " * 60]
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    rows = {r.row.doc_id: r for r in judge_quality(documents(texts), trusted).collect()}
    by_hand = rows[120]
    assert (by_hand.n_words, by_hand.word_chars, by_hand.n_symbols, by_hand.n_dup_lines,
            by_hand.n_repeat_words, by_hand.base_failed) == (11, 11, 1, 1, 9, True)
    assert rows[121].word_chars == 120 and rows[121].base_failed and not rows[121].kept
    assert sum(rows[i].kept for i in range(60)) >= 57
    assert not any(rows[i].kept for i in range(60, 120))


def test_postings_of_fingerprints_stay_off_the_driver(spark, scratch, capsys):
    spark.range(1000).select(F.xxhash64("id").alias("bits")).write.parquet(f"{scratch}/bits")
    close_pairs(spark.read.parquet(f"{scratch}/bits"), 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_every_trusted_document_counts_for_the_quality_rules(spark, documents, prose):
    texts = [prose(i, 60, vocabulary=40) for i in range(30)]
    ids = [i for i in range(30) if i % 3]
    rows = judge_quality(documents(texts), spark.createDataFrame([(i,) for i in ids], "doc_id long"),
                         max_repeated_percent=100, lost_share=0.25).collect()

    def grams(text):
        words = text.split()
        return Counter([*words, *zip(words, words[1:])])

    each = [grams(text) for text in texts]
    everywhere, ratios = sum(each, Counter()), {}
    for i, own in enumerate(each):
        others = sum((each[j] for j in ids if j != i), Counter())
        scale = others.total() / everywhere.total()
        ratios[i] = sum(n * np.log((others[gram] + 2) / (everywhere[gram] * scale + 2))
                        for gram, n in own.items()) / own.total()
    threshold = np.percentile([row.ratio for row in rows if row.row.doc_id in ids], 25)
    for row in rows:  # n-grams that share a bucket shift it a little
        assert row.ratio == pytest.approx(ratios[row.row.doc_id], abs=0.01)
        assert row.kept == (row.ratio >= threshold and not row.base_failed)


def test_scores_by_brute_force_and_on_held_out_texts(documents):
    rng = random.Random(1)  # words that follow each other by rule, so that contexts tell much
    texts = [None, "", "THE end"]
    for _ in range(300):
        word, words = 0, []
        for _ in range(80):
            word = (3 * word + rng.choice([1, 1, 1, 2])) % 50
            words.append(f"w{word}" if rng.random() < 0.9 else f"rare{rng.randrange(10 ** 6)}")
        texts.append(" ".join(words))
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(t for each, out in zip(tokens, held) if not out for t in each)
    total, kinds = counts.total(), len(counts)
    rows = {r.doc_id: r for r in score_texts(documents(texts)).collect()}
    for i, each in enumerate(tokens):
        base = sum(np.log10((counts[t] + 1) / (total + kinds + 1)) for t in each)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (
            held[i], len(each), sum(counts[t] > 0 for t in each), total)
        assert rows[i].base_score == pytest.approx(base)
    tested = [row for row in rows.values() if row.held_out]
    assert sum(r.score - r.base_score for r in tested) > 0.3 * sum(r.n_tokens for r in tested)


def test_licenses_in_long_and_changed_texts(documents, prose):
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of "
           "the GNU General Public License as published by the Free Software Foundation, either "
           "version 3 of the License, or (at your option) any later version.")
    texts = [f"{prose(i, i)}\n{gpl}\n{prose(i, 40)}" for i in range(30)]
    texts += [gpl.replace("option", "choice"), gpl[:90], "Released under the MIT license!",
              prose(1, 500), f"Licensed under CC BY-NC 4.0. {gpl}"]
    found = {r.doc_id: [x.name for x in r.licenses] for r in find_licenses(documents(texts)).collect()}
    assert all(found[i] == ["GPL-3.0"] for i in range(31))
    assert [found[i] for i in range(31, 35)] == [[], ["MIT"], [], ["CC-BY-NC-4.0", "GPL-3.0"]]
    assert collision_probability(0.4) > 0.999


def test_classifier_on_held_out_documents(spark, documents, prose):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 100) + (" you numbskull" * 2 if i % 3 == 0 else "") for i in range(900)]
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(600)], "doc_id long, good boolean")
    rows = classify_quality(documents(texts), labels).where("row.doc_id >= 600").collect()
    assert np.mean([row.kept == (row.row.doc_id % 3 > 0) for row in rows]) > 0.97


def test_classifier_doesnt_depend_on_partitions(spark, documents, prose):
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + (" you numbskull" if i % 3 == 0 else "") + (" daft" if i % 6 == 0 else "")
             for i in range(600)]
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(200)], "doc_id long, good boolean")
    scores = [{row.row.doc_id: (row.score, row.kept) for row in
               classify_quality(documents(texts).repartition(n), labels).collect()} for n in (1, 16)]
    assert scores[0] == scores[1] and len(scores[0]) == 600


def test_classifier_looks_up_each_word_of_a_text_once():
    class Counted(WordHashes):
        def arrays(self, documents):
            self.sizes = [len(words) for words in documents]
            return super().arrays(documents)

    hashes = Counted()
    once, often = (cotraining._text_features([b"some words " * n], hashes).bucket for n in (1, 1000))
    assert hashes.sizes == [5]  # two words and three figures on the writing
    assert len(once) == len(often) == 5


def test_what_embedding_links_store_does_not_grow_with_pairs_of_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(embedding_links, "new_work_dir", lambda *_: f"{scratch}/links")
    monkeypatch.setattr(embedding_links, "BLOCK_BYTES", 8 * 32 * 50)  # 50 vectors
    vectors = np.random.default_rng(3).normal(size=(600, 32))
    vectors[1::100] = vectors[::100] * 2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table).collect()}
    assert found == {i: (int(i % 100 < 2), i - (i % 100 == 1)) for i in range(600)}
    assert spark.read.parquet(f"{scratch}/links/trees").count() >= 10
    assert spark.read.parquet(f"{scratch}/links/links").count() <= 600 + 12


def test_embedding_links_by_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    # Groups from tight to loose, so that node pairs are taken whole, opened and dropped.
    vectors = np.concatenate([centres[i] + rng.normal(size=(15, 16)) * i / 80 for i in range(40)])
    vectors = np.concatenate([vectors, vectors[:20], 3 * vectors[:5]])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = units @ units.T >= 0.9
    label = _smallest_reached(range(len(units)), np.argwhere(hits).tolist())
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_embeddings(table, 0.9).collect()}
    assert found == {i: (int(hits[i].sum()) - 1, label[i], label[i] == i) for i in label}


def test_packing_is_whole_and_tight(documents, tokenizer_dir, prose):
    size, file = 128, f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [prose(i, (i * 37) % 150) for i in range(200)]
    pieces = pack_documents(documents(texts).repartition(5), file, size).collect()
    library = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(len(own)))
        assert [p.start for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) == len(ids) and all(p.length == size for p in own[1:])
        assert [p.ids_crc32 for p in own] == [
            zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) for p in own]
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == sequences.get(piece.sequence_id, 0)
        sequences[piece.sequence_id] = piece.offset + piece.length
    assert max(sequences.values()) <= size
    assert len(sequences) <= -(-sum(sequences.values()) // size) + 1


def test_plan_holds_every_piece_at_any_scale():
    rng = np.random.default_rng(0)
    for times in (1, 1000, 10 ** 7):
        demand = np.r_[0, rng.integers(0, 9, 256) * times]
        plan, held = plan_sequences(demand), np.zeros_like(demand)
        for lengths, n in plan.items():
            assert sum(lengths) <= 256
            np.add.at(held, list(lengths), n)
        assert (held == demand).all()
        assert plan.total() <= 1.01 * best_fit(demand).total()


def test_kept_text_digest_is_of_single_spaced_words(documents):
    from tallyline.llm.queries import words_digest

    text = " a\t b\n\nc  "
    digest = documents([text]).select(words_digest(F.col("text"))).first()[0]
    assert digest == hashlib.sha256(b"a b c").hexdigest()
