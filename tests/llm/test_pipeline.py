"""The whole pipeline, from raw documents to the encoded mixture, and what each stage does."""

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import sentence, table


def run(spark, docs, folder):
    docs.coalesce(3).write.parquet(str(folder / "documents.parquet"))
    return corpus_pipeline.run(spark, str(folder))


def test_each_stage_takes_effect(spark, tmp_path):
    """Texts and addresses are made up for the test."""
    rng = random.Random(11)
    good = [sentence(rng, 150) for _ in range(40)]
    good[5] += "\nWrite to someone@made-up.example today."
    rows = [(i, t, f"s{i % 2}") for i, t in enumerate(good)]
    rows += [(100, good[3], "s0"), (101, good[4].upper(), "s1"), (102, "too short", "s0"), (103, "same words here " * 60, "s0"), (104, None, None)]
    encoded = run(spark, table(spark, rows), tmp_path).collect()
    found = {r.doc_id for r in encoded}
    assert found <= set(range(40)) and len(found) > 30
    assert not any("someone@made-up.example" in r.text for r in encoded)
    assert all(r.pieces.exact and len(r.pieces.ids) > 0 for r in encoded)
    untouched = {i: t for i, t in enumerate(good) if i != 5}
    assert all(r.text == untouched[r.doc_id] for r in encoded if r.doc_id != 5)


@pytest.mark.parametrize("rows", ["odd_docs", "no_docs"])
def test_odd_and_missing_rows(spark, request, tmp_path, rows):
    docs = request.getfixturevalue(rows)
    encoded = run(spark, docs.drop("pieces"), tmp_path)
    assert encoded.columns == [c for c in docs.columns if c != "pieces"] + ["pieces"]
    assert (encoded.count() > 0) == (rows == "odd_docs")
