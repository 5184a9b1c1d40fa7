"""The suffix tree's scores against a tree that is grown plainly, one context after another."""

from __future__ import annotations

import math
import os
import random
import time
import zlib
from collections import Counter

import pytest

from tallyline.llm import suffix_tree_model
from tallyline.llm.suffix_tree_model import score_texts


def plain_scores(texts, min_count, min_gain):
    """Each text's log10 probability, by dictionaries of whole contexts; and the tree."""
    tokens = [["", *text.lower().split(), ""] for text in texts]
    learnt = [words for i, words in enumerate(tokens) if zlib.crc32(b"%d" % i) % 7 != 2]
    counts = Counter(word for words in learnt for word in words[1:])
    unseen = sum(counts.values()) + len(counts) + 1
    follows = {}
    for words in learnt:
        for i in range(1, len(words)):
            for first in range(i):
                follows.setdefault(tuple(words[first:i]), Counter())[words[i]] += 1
    tree = {}

    def counted(context):
        """The followers that the context's suffix has more than once."""
        shorter = follows[context[1:]] if context[1:] else counts
        return Counter({word: n for word, n in follows[context].items() if shorter[word] > 1})

    def probability(context, word):
        while context and context not in tree:
            context = context[1:]
        if not context:
            return (counts[word] + 1) / unseen
        own, kinds = counted(context), len(follows[context])
        return (own[word] + kinds * probability(context[1:], word)) / (own.total() + kinds)

    tried = {()}
    for length in range(1, max(map(len, tokens))):
        level = [context for context, own in follows.items()
                 if len(context) == length and own.total() >= min_count
                 and context[:-1] in tried and (length == 1 or context[1:] in tree)]
        gains = {context: sum(n * math.log(n / counted(context).total()
                                           / probability(context[1:], word))
                              for word, n in counted(context).items()) for context in level}
        tried.update(level)
        tree |= {context: True for context in level
                 if gains[context] > min_gain * len(follows[context])
                 and counted(context).total() >= min_count}
    return [sum(math.log10(probability(tuple(words[:i]), words[i]))
                for i in range(1, len(words))) for words in tokens], tree


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with habits: some phrases of up to six words come again and again."""
    rng = random.Random(5)
    phrases = [[f"w{rng.randrange(30)}" for _ in range(rng.randrange(2, 7))] for _ in range(12)]
    made = []
    for _ in range(150):
        words = []
        while len(words) < rng.randrange(1, 60):
            words += rng.choice(phrases) if rng.random() < 0.7 else [f"w{rng.randrange(200)}"]
        made.append(" ".join(words))
    return [*made, "", "W1", *["the same text once more"] * 30]


def test_scores_equal_a_plainly_grown_tree(documents, texts):
    expected, tree = plain_scores(texts, min_count=4, min_gain=1.0)
    assert max(map(len, tree)) >= 3
    found = {r.doc_id: r.score for r in score_texts(documents(texts), 4, 1.0).collect()}
    assert [found[i] for i in range(len(texts))] == pytest.approx(expected, rel=1e-5)


def test_scores_do_not_depend_on_partitions(documents, texts):
    one, many = ({r.doc_id: r.score for r in score_texts(documents(texts).repartition(n)).collect()}
                 for n in (1, 9))
    assert one == pytest.approx(many, rel=1e-6)


def test_scores_do_not_depend_on_the_size_of_portions(documents, texts):
    docs = documents([*texts, "word " * 500_000]).coalesce(1)
    one, many = ({r.doc_id: r.score for r in score_texts(docs, portion_tokens=n).collect()}
                 for n in (10_000_000, 1_000))
    assert one == pytest.approx(many, rel=1e-6)


def test_only_the_last_level_stays_on_disk(documents, texts, scratch, monkeypatch):
    monkeypatch.setattr(suffix_tree_model, "new_work_dir", lambda *_: f"{scratch}/text-scores")
    assert score_texts(documents(texts), 4, 1.0).count() == len(texts)
    left = sorted(os.listdir(f"{scratch}/text-scores"))
    assert len(left) == 3 and left[0] > "level_3" and left[1:] == ["portions", "words"]


def test_growing_leaves_no_shuffle_files(spark, documents, texts):
    def shuffled():
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        names = disk.getAllFiles().mkString("\n").split("\n")
        return {name for name in names if "/shuffle_" in name and name.endswith(".data")}

    docs, before = documents(texts), shuffled()
    scores = score_texts(docs, 4, 1.0)
    for _ in range(50):  # files are removed in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert scores.count() == len(texts)
