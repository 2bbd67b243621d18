"""The stored trigram model against modified Kneser-Ney smoothing written out
over plain counts of made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import language_model as lm


def _triples(text):
    words = ["</s>", "</s>", *text.lower().split(), "</s>"]
    return list(zip(words, words[1:], words[2:]))


class Plain:
    def __init__(self, texts):
        triples = Counter(t for text in texts for t in _triples(text))
        pairs = Counter(t[1:] for t in triples)
        words = Counter(p[1:] for p in pairs)
        self.levels = [words, pairs, triples]
        self.figures = []
        for counts in self.levels:
            seen = [sum(c == k for c in counts.values()) for k in range(1, 5)]
            y = seen[0] / (seen[0] + 2 * seen[1]) if min(seen) else 0
            off = [max(0, min(k, k - (k + 1) * y * seen[k] / seen[k - 1])) for k in (1, 2, 3)] if min(seen) else [0.5, 1, 1.5]
            total, rest = Counter(), defaultdict(float)
            for gram, c in counts.items():
                total[gram[:-1]] += c
                rest[gram[:-1]] += off[min(c, 3) - 1]
            self.figures.append((off, total, rest))

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.levels[0]) + 1)
        lower = self.chance(gram[1:])
        off, total, rest = self.figures[len(gram) - 1]
        if not total[gram[:-1]]:
            return lower
        c = self.levels[len(gram) - 1][gram]
        return ((c - off[min(c, 3) - 1] if c else 0) + rest[gram[:-1]] * lower) / total[gram[:-1]]


@pytest.mark.parametrize("frequent", [0, 2, 200])
def test_scores_equal_plain_counts(spark, monkeypatch, frequent):
    rng = random.Random(frequent)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(700)] + ["w0 w1 w2 " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "LONG", 3)
    learnt = docs.where("doc_id % 4 <> 0")
    plain = Plain([t for i, t in enumerate(texts) if i % 4])
    for r in lm.score_texts(docs, lm.train_ngram_model(learnt)).collect():
        expected = sum(math.log10(plain.chance(t)) for t in _triples(texts[r.doc_id]))
        assert r.score == pytest.approx(expected, rel=1e-9), r.doc_id


def test_every_word_is_counted_whatever_its_short_keys(spark):
    """Among so many one-word texts some triples share a short key."""
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        docs = spark.range(400_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
        scores = lm.score_texts(docs, lm.train_ngram_model(docs)).selectExpr("n_known", "round(base_score, 9) AS base").distinct().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    below = 800_000 + 0.5 * 400_002
    assert scores == [(2, round(math.log10(1.5 / below) + math.log10(400_000.5 / below), 9))]
