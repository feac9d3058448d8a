"""Encoding, training order, shards, mixtures, search and fixity: round trips and brute force."""

import base64
import os
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.llm import fixity, metric_tree, mixing, piece_encoding, queries, resharding, training_order
from logloom.llm.components import connected_components
from logloom.llm.piece_transducer import PieceTransducer
from logloom.llm.queries import tokenizer_file
from logloom.llm.token_packing import TokenPacking
from logloom.session import fresh_dir
from tests.llm import plain
from tests.llm.conftest import table


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_models_own_library(odd_docs, odd_rows, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = piece_encoding.encode_texts(odd_docs, tokenizer_file("piece_bpe_32k.model"))
    assert sorted(encoded.columns) == sorted(odd_docs.columns)
    decoded = piece_encoding.decode_ids(F.col("pieces.ids"), odd_docs, tokenizer_file("piece_bpe_32k.model"))
    for r in encoded.withColumn("decoded", decoded).collect():
        if r.text is None:
            assert r.pieces is None and r.decoded is None
        else:
            assert r.pieces.ids == library.encode(r.text)
            assert r.decoded == r.text.replace("▁", " ") and r.pieces.exact == ("▁" not in r.text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="aeinrst .,▁é\n\t😀0x", max_size=40))
def test_shortest_path_equals_merging(text):
    global _shared
    if "_shared" not in globals():
        with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
            proto = f.read()
        _shared = PieceTransducer(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    transducer, library = _shared
    assert transducer.encode(" " + text).tolist() == library.encode(text) or not text


@pytest.mark.parametrize("word", ["." * 5_000, "漢字" * 3_000, "a.,;" * 2_000, "x" * 5_000 + "!" * 2_000])
def test_long_words_are_encoded_like_others(word, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    text = f"before {word} after"
    pieces = piece_encoding.encode_column(pa.array([text]), model)[0].as_py()
    assert pieces["ids"] == library.encode(text) and pieces["exact"]


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 5, 64, 1000, 4097):
        slots = training_order.permuted(np.arange(size), size, key=9)
        assert sorted(slots.tolist()) == list(range(size))
    assert (training_order.permuted(np.arange(1000), 1000, 1) != training_order.permuted(np.arange(1000), 1000, 2)).any()


def encoded(ranks, texts):
    """The token ids of every text by the vocabulary's own library, and the id that ends a text."""
    with open(ranks, "rb") as f:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    encoding = tiktoken.Encoding("own", pat_str=training_order.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    return [encoding.encode_ordinary(t) for t in texts], len(known)


def test_training_order_round_trip(spark, odd_docs, odd_rows, no_docs):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    want, end = encoded(ranks, [t for _, t, _ in odd_rows if t is not None])
    ordered, packing = training_order.training_order(odd_docs, ranks, key=3, length=64, shard_bytes=128 * 200)
    rows = ordered.collect()
    assert [r.slot for r in sorted(rows, key=lambda r: (r.shard, r.byte_offset))] == list(range(len(rows)))
    assert all(r.shard == r.slot // 200 for r in rows)
    tokens = {r.slot: packing.unpack(r.packed, 64) for r in rows}
    assert Counter(np.concatenate(list(tokens.values())).tolist()) - Counter({end: 10**9}) == Counter(t for text in want for t in text)
    # Each sequence names the documents whose tokens it holds.
    assert {i for r in rows for i in r.doc_ids} == {i for i, t, _ in odd_rows if t is not None}
    folder = fresh_dir(spark, "bins")
    for r in training_order.write_shards(ordered, packing, "file://" + folder, 64).collect():
        with open(r.path, "rb") as f:
            assert f.read() == b"".join(tokens[slot].astype("<u2").tobytes() for slot in sorted(tokens) if slot // 200 == r.shard)
    assert training_order.training_order(no_docs, ranks, key=3)[0].collect() == []


def test_texts_keep_the_order_of_their_tokens(odd_docs, odd_rows):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    want, end = encoded(ranks, [t for _, t, _ in odd_rows if t is not None])
    packing = training_order.token_packing(odd_docs, ranks)
    found = Counter()
    parts = {}
    for r in sorted(training_order.packed_sequences(odd_docs, ranks, packing, 64).collect(), key=lambda r: (r.part, r.number)):
        parts.setdefault(r.part, []).extend(packing.unpack(r.packed, 64).tolist())
    for ids in parts.values():
        text = []
        for token in ids:
            if token == end:
                found[tuple(text)] += 1
                text = []
            else:
                text.append(token)
    # End tokens also fill up the last sequence of a partition.
    assert found - Counter({(): 10**9}) == Counter(map(tuple, want)) - Counter({(): 10**9})


def test_packing_round_trip():
    rng = np.random.default_rng(1)
    packing = TokenPacking(rng.permutation(1 << 16)[:3000])
    ids = np.concatenate([rng.integers(0, 1 << 16, (50, 40)), packing.ids[rng.integers(0, 300, (50, 40))]]).astype(np.uint16)
    assert [packing.unpack(p, 40).tolist() for p in packing.pack(ids)] == ids.tolist()
    assert packing.pack(ids[:0]) == []


def test_training_order_is_read_from_its_shards(spark, odd_docs, tmp_path, monkeypatch):
    folder = fresh_dir(spark, "shards")
    odd_docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "fresh_dir", lambda *_: folder)
    got = sorted(queries.training_order(spark, str(tmp_path)).collect(), key=lambda r: r.slot)
    files = sorted(os.listdir(folder))
    assert files and b"".join(open(os.path.join(folder, f), "rb").read() for f in files) == b"".join(r.tokens for r in got)
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    ordered, packing = training_order.training_order(docs, tokenizer_file("byte_bpe_50k.tiktoken"), queries.ORDER_KEY)
    want = sorted(ordered.collect(), key=lambda r: r.slot)
    assert [(r.slot, r.byte_offset, r.doc_ids) for r in got] == [(r.slot, r.byte_offset, r.doc_ids) for r in want]
    assert [r.tokens for r in got] == [packing.unpack(r.packed, training_order.SEQUENCE_TOKENS).astype("<u2").tobytes() for r in want]


def test_flow_moves_the_fewest_bytes():
    assert resharding.cheapest_flow([10, 2, 6], [6, 6, 6]) == {(0, 0): 6, (0, 1): 4, (1, 1): 2, (2, 2): 6}
    moves = resharding.cheapest_flow([9, 9, 9, 9], [18, 18])
    assert sum(v for (i, j), v in moves.items() if i != j) == 18
    with pytest.raises(ValueError):
        resharding.cheapest_flow([5], [4])


def fewest_moved(sizes, capacities):
    """Bytes that don't fit into their own shard, or have none, must move; no others."""
    return sum(max(0, s - (capacities[i] if i < len(capacities) else 0)) for i, s in enumerate(sizes))


def test_flow_equals_the_bound_for_any_sizes():
    rng = np.random.default_rng(5)
    for _ in range(300):
        sizes = rng.integers(0, 40, rng.integers(1, 9)).tolist()
        parts = rng.integers(1, 6)
        capacities = [sum(sizes) * (j + 1) // parts - sum(sizes) * j // parts for j in range(parts)]
        moves = resharding.cheapest_flow(sizes, capacities)
        assert sum(v for (i, j), v in moves.items() if i != j) == fewest_moved(sizes, capacities)
        assert [sum(v for (i, _), v in moves.items() if i == k) for k in range(len(sizes))] == sizes


def test_many_files_are_planned_quickly():
    blocks = [(i, 0, 900 + i % 200, 10) for i in range(200_000)]
    total = sum(b[2] for b in blocks)
    start = time.monotonic()
    placed = resharding.assign_blocks(blocks, [total // 24 + 1] * 24)
    assert time.monotonic() - start < 20
    held = Counter()
    for (_, _, size, _), (_, _, new, _) in zip(sorted(blocks, key=lambda b: (-b[2], b[0])), placed):
        held[new] += size
    assert max(held.values()) - min(held.values()) < 3000


def stored(docs, path, files):
    docs.repartition(files).write.parquet(str(path))
    return docs.sparkSession.read.parquet(str(path))


@pytest.mark.parametrize("files", [1, 3, 9])
def test_resharding_keeps_all_rows(odd_docs, odd_rows, tmp_path, files):
    moved = resharding.reshard(stored(odd_docs, tmp_path / "docs", files), 4)
    assert set(moved.columns) == set(odd_docs.columns) | {"slot", "shard"}
    rows = moved.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in rows) == Counter(odd_rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_rows_without_ids_spread_and_whole_files_stay(spark, no_docs, tmp_path):
    docs = stored(table(spark, [(None, "same text", None)] * 2400), tmp_path / "docs", 8)
    held = Counter(r.shard for r in resharding.reshard(docs, 6).collect())
    assert len(held) == 6 and max(held.values()) - min(held.values()) < 40
    moved = resharding.reshard(docs, 6).select("shard", "slot", F.input_file_name().alias("path")).collect()
    # Six of the eight files are still read where they were.
    assert len({(r.shard, r.path) for r in moved if str(tmp_path) in r.path}) == 6
    assert resharding.reshard(stored(no_docs, tmp_path / "none", 1), 4).collect() == []


def test_mixture(odd_docs, odd_rows, no_docs):
    report = [r.asDict() for r in mixing.mixture_report(odd_docs).collect()]
    sizes = {i: plain.quality(t)[0] for i, t, _ in odd_rows}
    assert Counter((r["doc_id"], r["size"]) for r in report) == Counter((i, sizes[i]) for i, _, _ in odd_rows)
    total = sum(sizes[i] for i, _, _ in odd_rows)
    names = sorted({s for _, _, s in odd_rows if s}) + [None]
    held = {n: sum(sizes[i] for i, _, s in odd_rows if s == n) for n in names}
    left, open_, target = total, {n: (5, 2, 1)[k % 3] for k, n in enumerate(names)}, {}
    while True:
        part = left / sum(open_.values())
        full = [n for n, w in open_.items() if part * w > 3 * held[n]]
        if not full:
            target |= {n: part * w for n, w in open_.items()}
            break
        for n in full:
            target[n] = 3 * held[n]
            left -= target[n]
            del open_[n]
    source = {i: s for i, _, s in odd_rows}
    assert all(r["target"] == pytest.approx(target[source[r["doc_id"]]]) for r in report)
    assert all(r["taken"] in {0, r["size"], 2 * r["size"], 3 * r["size"]} for r in report)
    taken = sum(r["taken"] for r in report)
    assert taken <= total and total - taken <= max(sizes.values())
    mixed = mixing.mixed_texts(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sum(plain.quality(r.text)[0] for r in mixed.collect()) == taken
    assert mixing.mixture_report(no_docs).collect() == [] and mixing.mixed_texts(no_docs).collect() == []


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 64)
    monkeypatch.setattr(metric_tree, "NODE_ROWS", 16)
    monkeypatch.setattr(metric_tree, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(500, 8)), np.tile(rng.normal(size=8), (150, 1)), np.zeros((5, 8))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [1.0, None] + [0.0] * 6), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8)]
    df = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    got = {tuple(r) for r in metric_tree.top_inner_products(df, F.col("vec_id") % 20 == 0).collect()}
    whole = np.floor(1024 * vectors).astype(int)
    want = set()
    for q in range(0, len(whole), 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i != q][:10]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(order)}
    assert got == want
    assert metric_tree.top_inner_products(df.limit(0), F.lit(True)).collect() == []


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "RANGE_BYTES", 50)
    monkeypatch.setattr(fixity, "FAN_OUT", 3)
    schema = "archive string, offset long, content string"
    first = {(a, i * 10): f"{a}{i}" for a in ("a", "b", None) for i in range(200)} | {("c", 0): None, ("b", None): "x"}
    # Damage made up for the test.
    second = dict(first) | {("a", 770): "broken", ("c", 0): "", ("d", 5): "new"}
    del second[None, 1990]
    frame = lambda records: spark.createDataFrame([(a, o, c) for (a, o), c in records.items()], schema)
    got = {(r.archive, r.offset, r.damage) for r in fixity.audit_replicas(frame(first), frame(second)).collect()}
    assert got == {("a", 770, "changed"), ("c", 0, "changed"), ("d", 5, "extra"), (None, 1990, "missing")}
    assert fixity.audit_replicas(frame(first), frame(first)).collect() == []
    assert fixity.audit_replicas(frame({}), frame({})).collect() == []


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(-5, 3), (3, -5), (9, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 60)} | {3: -5}
    assert {k: v for k, v in got.items() if k != v} == want


def test_tokenizer_files_exist():
    assert os.path.exists(tokenizer_file("piece_bpe_32k.model"))
