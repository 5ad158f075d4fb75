"""Scores of the n-gram trie against a plain count of words, pairs and triples; all texts are made up."""

import math
import random
from collections import Counter

import pytest

from spendlens.llm.language_model import fit_language_model, model_scores

START = "\n"


def plain_scores(training: list[str], texts: list[str]) -> list[float]:
    """Discounted probabilities straight from dictionaries of tuples."""
    ones, pairs, triples = Counter(), Counter(), Counter()
    for text in training:
        tokens = [START, *text.lower().split(), START]
        ones.update(tokens[1:])
        pairs.update(zip(tokens, tokens[1:]))
        triples.update(zip(tokens, tokens[1:], tokens[2:]))
    total, kinds = ones.total(), len(ones)
    triples = {t: n for t, n in triples.items() if n > 1}

    def p(a, b, c):
        found = (ones[c] + 1) / (total + kinds + 1)
        if ones[b]:
            followers = sum(first == b for first, _ in pairs)
            found = (max(pairs[b, c] - 0.75, 0) + 0.75 * followers * found) / ones[b]
        if a and pairs[a, b]:
            kept = {t: n - 0.75 for t, n in triples.items() if t[:2] == (a, b)}
            found = kept.get((a, b, c), 0) / pairs[a, b] + (1 - sum(kept.values()) / pairs[a, b]) * found
        return found

    out = []
    for text in texts:
        tokens = [None, START, *text.lower().split(), START]
        out.append(sum(math.log10(p(*t)) for t in zip(tokens, tokens[1:], tokens[2:])))
    return out


def test_scores_match_plain_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "B", "c", "dd", "é"], [9, 4, 2, 1, 1], k=rng.randint(0, 30))) for _ in range(80)]
    texts += ["", "unseen a b", "a " * 3000, texts[0], texts[0]]
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    model = fit_language_model(table.where("doc_id % 3 > 0").repartition(3))
    expected = plain_scores([t for i, t in enumerate(texts) if i % 3], texts)
    for row in table.repartition(4).select("doc_id", model_scores(table.text, model).alias("found")).collect():
        assert row.found.score == pytest.approx(expected[row.doc_id], abs=0.001 * row.found.n_tokens + 1e-6)


def test_longer_contexts_change_scores(spark):
    # "c" follows "a b" and "d" follows "x b", never the other way round.
    table = spark.createDataFrame([(1, "a b c x b d " * 20), (2, "a b c x"), (3, "a b d a")], "doc_id long, text string")
    model = fit_language_model(table.where("doc_id = 1"))
    scores = {r.doc_id: r.found.score for r in table.select("doc_id", model_scores(table.text, model).alias("found")).collect()}
    assert scores[2] > scores[3] + 0.5


def test_an_empty_corpus_knows_no_word(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = fit_language_model(table.limit(0))
    found = [r.found for r in table.select(model_scores(table.text, model).alias("found")).collect()]
    assert [(r.n_tokens, r.n_known, r.score) for r in found] == [(3, 0, 0.0), (1, 0, 0.0)]
