import random

import pytest

# Extra columns whose names the operators use themselves.
EXTRA = ["row", "size", "place", "total", "pieces", "slot", "shard", "lines", "words"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)


def table(spark, rows):
    """Documents (doc_id, text, source), with extra columns of clashing names."""
    full = [(i, t, None, s, len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def sentence(rng, words):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(90)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: null, empty, blank, very long, copied, nearly copied, and some ordinary ones."""
    rng = random.Random(5)
    base = [sentence(rng, 300) for _ in range(12)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(base)]
    rows += [(20, None, "s0"), (21, "", None), (22, " \n\t ", "s1"), (23, "\x0bone\x0c", "s1"), (24, "x" * 300_000, "s2")]
    rows += [(30, base[0], "s1"), (31, base[0], None), (32, base[1] + " more", "s2"), (33, base[1].upper(), "s2")]
    rows += [(40, "same words here " * 40, "s0"), (41, "a b\na b\n\nA B\n" * 20, "s0"), (42, "# % | <b> été 😀 ▁ " * 20, "é")]
    rows += [(43, sentence(rng, 40_000), "s0")]
    return rows + [rows[3], rows[3]]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return table(spark, odd_rows).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [])
