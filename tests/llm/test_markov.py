"""The hidden Markov language model against sums over all state paths, and against plain counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmart.llm import markov
from tests.llm.helpers import docs_of, prose


def chain_of(states=3, classes=5, seed=4):
    pick = np.random.default_rng(seed)
    return markov.Chain(*(markov._shares(pick.random(size)) for size in (states, (states, states), (states, classes))))


def by_all_paths(chain, sequence):
    """Probability of a sequence, and the expected counts, as sums over every path of states."""
    total, start, moves, classes = 0.0, *(np.zeros(x.shape) for x in (chain.start, chain.moves, chain.classes))
    for path in product(range(len(chain.start)), repeat=len(sequence)):
        p = float(chain.start[path[0]]) * math.prod(float(chain.moves[a, b]) for a, b in zip(path, path[1:]))
        p *= math.prod(float(chain.classes[s, c]) for s, c in zip(path, sequence))
        total += p
        start[path[0]] += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
        for s, c in zip(path, sequence):
            classes[s, c] += p
    return total, start / total, moves / total, classes / total


def test_recursions_equal_sums_over_all_paths():
    chain, sequences = chain_of(), [[1, 4, 0, 0, 2, 3], [2, 2, 4], [0]]
    tokens = np.concatenate(sequences)
    lengths = np.array([len(s) for s in sequences])
    starts = np.cumsum(lengths) - lengths
    paths = [by_all_paths(chain, s) for s in sequences]
    assert np.allclose(markov.log_likelihoods(chain, tokens, starts, lengths), [math.log10(p[0]) for p in paths], atol=1e-5)
    found = markov.expected_counts(chain, tokens, starts, lengths)
    for ours, expected in zip((found.start, found.moves, found.classes), zip(*(p[1:] for p in paths))):
        assert np.allclose(ours, sum(expected), atol=1e-5)


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up texts in two vocabularies, with odd ones among them.
    texts = [prose(i, 40, 60) if i % 2 else prose(i, 40, 60).replace("w", "v") for i in range(80)]
    texts += [None, "", " \t\n", "Unheard-of ÉTÉ words", "É\x0bé\x0c\x1cx", "w1q " * 3_000, texts[0], "ab"]
    docs = docs_of(spark, texts).union(docs_of(spark, [(5, texts[4]), (None, "w1q w2q")]))
    docs = docs.withColumns({"row": F.lit("x"), "n": F.lit(1), "word": F.lit("y"), "classes": F.lit(2)})
    rows = markov.score_texts(docs, F.col("doc_id") % 10 == 0).collect()
    return [(r["doc_id"], r["text"]) for r in docs.collect()], rows


def test_counts_and_base_score_equal_a_plain_count(scored):
    texts, rows = scored
    tokens = {i: [w.decode() for w in (t or "").encode().lower().split()] + [""] for i, t in texts}
    counts = Counter(w for i, t in texts if i is None or i % 10 for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    assert sorted(r["doc_id"] or 0 for r in rows) == sorted(i or 0 for i, _ in texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (r["doc_id"] is not None and r["doc_id"] % 10 == 0, len(words), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in words)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words), rel_tol=1e-9)


def test_held_out_texts_are_likelier_than_by_counts_alone(scored):
    held_out = [r for r in scored[1] if r["held_out"] and r["n_tokens"] > 20]
    assert len(held_out) == 8
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 5 * len(held_out)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in scored[1])


def test_words_outside_the_list_are_looked_up(spark, monkeypatch):
    docs = docs_of(spark, [prose(i, 30, 50) for i in range(12)])
    whole = {r["doc_id"]: r for r in markov.score_texts(docs, F.col("doc_id") == 3).collect()}
    monkeypatch.setattr(markov, "LISTED_SHARE", 0.02)
    monkeypatch.setattr(markov, "OWN_CLASSES", 4)
    for r in markov.score_texts(docs, F.col("doc_id") == 3).collect():
        assert (r["n_known"], r["n_tokens"]) == (whole[r["doc_id"]]["n_known"], 31)
        assert math.isclose(r["base_score"], whole[r["doc_id"]]["base_score"], rel_tol=1e-9)


def test_no_texts_or_nothing_to_learn_from(spark):
    assert markov.score_texts(docs_of(spark, []), F.lit(False)).collect() == []
    only = markov.score_texts(docs_of(spark, ["a b", None]), F.lit(True)).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in only] == [(0, 0)] * 2
    assert all(math.isfinite(r["score"]) for r in only)
