"""Periodic runs, whitening and the language model against plain versions, on rows built here.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockstats.llm import language_model, markov, periodic_runs, whitening, word_counts

ODD_TEXTS = [None, "", " \n\t ", "one", "ha ha ha ha ha", "ha ha ha ha ha ha", "a b " * 4, "x " + "a\x00 b\nc\t" * 5 + "a\x00 d",
             "é è " * 9, " ".join(f"w{k % 700}" for k in range(3000)), "ha " * 20_000 + "end " + "ha " * 20_000]


def plain_runs(words):
    """Every maximal stretch with its smallest period, found period by period."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if j > i and len(stretch) >= max(6, 4 * q) and not any(stretch[r:] == stretch[:-r] for r in range(1, q)):
                found.append((i, len(stretch), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_period_by_period():
    rng = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 5, 50])) for _ in range(rng.choice([0, 5, 40, 120]))]
            for _ in range(rng.randint(0, 3) if words else 0):
                begin, period = rng.randrange(len(words)), rng.randint(1, 1 + len(words) // 5)
                for k in range(begin + period, min(len(words), begin + rng.randint(3, 7) * period)):
                    words[k] = words[k - period]
            texts.append(words)
        begins = np.cumsum([0, *map(len, texts)])
        got = periodic_runs.find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(len(texts)), np.diff(begins)))
        assert list(zip(*map(np.ndarray.tolist, got))) == [(b + s, n, q) for b, t in zip(begins.tolist(), texts) for s, n, q in plain_runs(t)]


def test_squared_differences_are_exact():
    rng = np.random.default_rng(2)
    blocks, windows = rng.integers(0, 7000, (5, 64)), rng.integers(0, 7000, (5, 128))
    want = [[((b - w[k:k + 64]) ** 2).sum() for k in range(64)] for b, w in zip(blocks, windows)]
    assert periodic_runs.squared_differences(blocks, windows).tolist() == want


def test_runs_are_collapsed_in_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "b " * 8, "x"), (4, "ha " * 7, "x")],
                                 "doc_id bigint, text string, runs string")
    got = periodic_runs.collapse_runs(docs.repartition(3)).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    for r in got:
        text = "b " * 8 if r.doc_id is None else "ha " * 7 if r.doc_id == 4 and r.n_words == 7 else ODD_TEXTS[r.doc_id]
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 20_000, 1), (20_001, 20_000, 1)]
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs)
        assert r.collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0


@pytest.mark.parametrize("rank", [12, 3, 0])
def test_whitening_equals_the_eigenvectors(spark, rank):
    rng = np.random.default_rng(rank)
    rows = rng.normal(size=(300, rank)) @ rng.normal(size=(rank, 12)) * 50 + 1e5
    rows = np.vstack([rows, rows[:20]])
    table = [(i, [float(x) for x in r], "x") for i, r in enumerate(rows)]
    table += [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] + [1.0] * 11, "x"), (903, [float("inf")] * 12, "x")]
    vectors = whitening.finite_vectors(spark.createDataFrame(table, "vec_id bigint, embedding array<double>, whitened string").repartition(4))
    fitted = whitening.fit_whitening(whitening.stored_vectors(vectors))
    centred = rows - rows.mean(axis=0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(rows))
    values, turn = values[::-1][:min(rank, 8)], turn[:, ::-1][:, :min(rank, 8)]
    assert fitted.count == len(rows) and np.allclose(fitted.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((fitted.components @ turn)), np.eye(min(rank, 8)), atol=1e-7)
    if rank:
        whitened = fitted.whiten(vectors)
        assert whitened.count() == len(rows) and whitening.covariance_error(whitened, min(rank, 8)) < 1e-8


def test_whitening_finds_every_direction_of_equal_variances(spark):
    rows = [(k, [100.0 * s if j == k else 0.0 for j in range(10)]) for k in range(10) for s in (1, -1)]
    fitted = whitening.fit_whitening(whitening.finite_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")))
    assert np.allclose(fitted.variances, 1000) and np.allclose(fitted.components @ fitted.components.T, np.eye(8))
    none = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert len(whitening.fit_whitening(whitening.finite_vectors(none)).components) == 0


def random_model(states, symbols, seed=3):
    rng = np.random.default_rng(seed)
    return markov.Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(symbols), states).T)


def test_recursions_sum_over_all_state_sequences(monkeypatch):
    monkeypatch.setattr(markov, "WINDOW_SYMBOLS", 5)
    model, rng = random_model(3, 4), np.random.default_rng(4)
    lengths = [6, 1, 0, 3, 7, 2]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    symbols = rng.integers(0, 4, starts[-1]).astype(np.int16)
    want = markov.Expected.none(model)
    logs = []
    for a, b in zip(starts[:-1], starts[1:]):
        seen, paths = symbols[a:b], []
        for path in itertools.product(range(3), repeat=len(seen)):
            p = model.start[path[0]] if path else 1.0
            for k, (z, x) in enumerate(zip(path, seen)):
                p *= model.emit[x, z] * (model.move[path[k - 1], z] if k else 1)
            paths.append((path, p))
        total = sum(p for _, p in paths)
        logs.append(math.log(total))
        for path, p in paths:
            for k, (z, x) in enumerate(zip(path, seen)):
                want.emit[x, z] += p / total
                if k:
                    want.move[path[k - 1], z] += p / total
                else:
                    want.start[z] += p / total
    assert np.allclose(markov.log_likelihoods(model, symbols, starts), logs)
    got = markov.expected_counts(model, symbols, starts)
    assert np.allclose(got.start, want.start) and np.allclose(got.move, want.move) and np.allclose(got.emit, want.emit)


@pytest.fixture(scope="module")
def prose():
    """Texts that change between two made-up languages, which counts of single words cannot foresee."""
    rng = random.Random(5)
    languages = [[f"{letter}{k}" for k in range(300)] for letter in "pq"]
    texts = [" ".join(rng.choice(languages[(i + k // 40) % 2]) for k in range(120)) for i in range(400)]
    return texts + [None, "", "UNKNOWN words", "P1 p1\x0bP1", "w" * 100_000]


def test_scores_of_texts(spark, prose, monkeypatch):
    monkeypatch.setattr(language_model, "frequent_words", lambda counts: word_counts.frequent_words(counts, 250))
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(prose)] + [(None, "p1", 1.0)] * 2, "doc_id bigint, text string, score double")
    rows = language_model.score_documents(docs.repartition(3), F.col("doc_id") % 4 > 0).collect()
    tokens = {i: [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").encode().split()), None] for i, t in enumerate(prose)}
    tokens[None] = [b"p1", None]
    counts = Counter(w for i, words in tokens.items() if i and i % 4 for w in words)
    n, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(prose) + 2
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == \
            (bool(r.doc_id and r.doc_id % 4), len(words), sum(counts[w] > 0 for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in words))
    held_out = [r for r in rows if not r.training and r.n_tokens > 100]
    assert all(r.score > r.base_score for r in held_out)
    again = language_model.score_documents(docs.where("false"), F.lit(True))
    assert again.count() == 0
    untrained = language_model.score_documents(docs.limit(5), F.lit(None).cast("boolean")).collect()
    assert all((r.n_known, r.base_score) == (0, 0) and r.score <= 0 for r in untrained)


def test_a_small_vocabulary_has_symbols_of_its_own_and_the_model_is_a_distribution(spark):
    texts = [f"w{k % 9} v{k}" for k in range(60)]
    known = sorted({w for t in texts for w in t.split()})
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id bigint, text string, use boolean")
    vocabulary = language_model.read_vocabulary(word_counts.stored_counts(docs.select("text")), len(texts))
    assert vocabulary.tokens == 180 and vocabulary.distinct == len(known) + 1
    assert vocabulary.symbol_counts[1 + language_model.OWN_SYMBOLS:].sum() == 0
    encoded = language_model.encode_texts(docs.selectExpr("doc_id AS id", "text", "use AS training"), vocabulary)
    model = language_model.train(encoded, vocabulary, passes=2)
    assert np.allclose(model.emit.sum(axis=0), 1) and np.allclose(model.move.sum(axis=1), 1) and np.isclose(model.start.sum(), 1)
