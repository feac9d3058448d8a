"""Repeated passages against a search of all windows, whitened vectors against numpy's own decomposition."""

import random

import numpy as np
import pytest

from logloom.llm import passage_automata
from logloom.llm.eigenpairs import leading_eigenpairs
from logloom.llm.passage_automata import SuffixAutomaton, without_repeated_passages
from logloom.llm.whitening import whiten
from tests.llm.conftest import sentence, table
from tests.llm.plain_repairs import unrepeated


def shared_passages(words=20):
    """Texts made up of passages that recur at, above and just below the window, with other words around them."""
    rng = random.Random(8)
    common = [sentence(rng, n) for n in (words - 1, words, words + 1, 60, 200)]
    docs = {}
    for doc_id in range(120):
        parts = [sentence(rng, rng.randrange(30)), rng.choice(common), sentence(rng, 5), rng.choice(common)]
        if doc_id % 10 == 0:
            part = parts[-1].split(" ")
            part[rng.randrange(len(part))] = "changed"
            parts[-1] = " ".join(part)
        docs[doc_id] = "\n".join(parts)
    return docs | {200: None, 201: "", 202: "again and " * 60, 203: "again and " * 30, 204: " ".join(["x"] * 500), 205: docs[3]}


@pytest.mark.parametrize("passages_of_a_shard", [256, 2])
def test_words_left_equal_brute_force(spark, monkeypatch, passages_of_a_shard):
    monkeypatch.setattr(passage_automata, "SHARD_PASSAGES", passages_of_a_shard)
    docs = shared_passages()
    got = without_repeated_passages(table(spark, [(i, t, "s") for i, t in docs.items()]).repartition(4))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == unrepeated(docs, 20)


def test_repeated_rows_and_ids(spark, odd_docs, odd_rows, no_docs):
    got = without_repeated_passages(odd_docs).collect()
    assert len(got) == len(odd_rows)
    first = [r for r in got if r.doc_id == 3]
    assert len(first) == 3 and all(r.n_removed == 0 for r in first)
    assert without_repeated_passages(no_docs).collect() == []
    same_id = table(spark, [(None, "a b c " * 20, "s"), (None, "d e f " * 20, "s"), (None, None, None)])
    assert sorted(r.n_words for r in without_repeated_passages(same_id).collect()) == [0, 60, 60]


def test_automaton_lengths_equal_search():
    rng = random.Random(2)
    automaton, known = SuffixAutomaton(), []
    for _ in range(30):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 25))]
        want = []
        for end in range(1, len(words) + 1):
            fits = [n for n in range(end + 1) if any(words[end - n : end] == k[i : i + n] for k in known for i in range(len(k) - n + 1))]
            want.append(max(fits, default=0))
        assert automaton.matches(words) == want
        automaton.add(words)
        known.append(words)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int, x string")


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = (rng.standard_normal((400, 30)) * np.linspace(1, 3, 30)).astype(np.float32)
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(values)]
    odd = [(900, None, 0, ""), (901, [None] * 30, 0, ""), (902, [float("nan")] * 30, 0, ""), (903, [float("inf")] * 30, 0, "")]
    got = whiten(vectors(spark, rows + odd)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * values.astype(float)).astype(np.int64) + 100_000
    centred = x - x.sum(0) / 400
    spread, axes = np.linalg.eigh(centred.T @ centred / 400)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(spread[::-1][:8])
    assert np.abs(np.abs(got["whitened"].to_numpy().reshape(400, 8)) - np.abs(want)).max() < 1e-9
    assert [int(d) for d in got["deviation"][::8]] == ((400 * x - x.sum(0)).astype(object) ** 2).sum(1).tolist()
    assert np.allclose(got["explained"][:8], spread[::-1][:8] / spread.sum(), rtol=1e-12)
    assert got["identity_error"].max() < 1e-10


def test_few_and_equal_vectors(spark):
    assert whiten(vectors(spark, [])).collect() == []
    assert whiten(vectors(spark, [(1, [1.0, 2.0], 0, "")] * 3)).collect() == []
    assert {r.component for r in whiten(vectors(spark, [(1, [1.0, 2.0], 0, ""), (2, [2.0], 0, "")])).collect()} == {1}


def test_eigenpairs_of_a_wide_matrix():
    rng = np.random.default_rng(6)
    rows = rng.standard_normal((900, 400))
    matrix = rows.T @ rows
    values, axes = leading_eigenpairs(lambda v: matrix @ v, 400, 5)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-10 * values[0]
