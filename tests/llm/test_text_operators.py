"""Quality, near duplicates, personal data and licences against brute force on odd rows."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from logloom.llm import licences, line_quality, personal_data, simhash
from logloom.llm.storage import staged
from tests.llm import plain
from tests.llm.conftest import sentence, table
from tests.plan_columns import shuffled_types


def test_quality_measures(odd_docs, odd_rows, no_docs):
    report = line_quality.quality_report(odd_docs)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = Counter(tuple(r[n] for n in names) for r in report.collect())
    assert got == Counter((i, *plain.quality(t)) for i, t, _ in odd_rows)
    assert line_quality.quality_report(no_docs).collect() == []


def test_common_lines_are_cut_and_depleted_documents_rejected(spark):
    rng = random.Random(1)
    menu, notice = "Home About Contact " + sentence(rng, 30), "All rights reserved " + sentence(rng, 30)
    rows = [(i, f"{menu.upper()}\n {notice}\n{sentence(rng, 120)}", "a") for i in range(30)]
    rows += [(100, f"{menu}\n{notice}\n{sentence(rng, 20)}", "a"), (101, f"{menu}\n{notice}\n{sentence(rng, 20)}", "b")]
    docs = table(spark, rows)
    report = {r.doc_id: r for r in line_quality.quality_report(docs).collect()}
    assert all(report[i].kept and report[i].cut_chars == len(menu + notice) + 1 for i in range(30))
    assert not report[100].kept and not report[100].base_failed
    assert report[101].kept and report[101].cut_chars == 0
    good = line_quality.keep_good_texts(docs)
    assert good.columns == docs.columns
    texts = {r.doc_id: r.text for r in good.collect()}
    assert texts == {i: t.split("\n")[2] if i < 100 else t for i, t, _ in rows if i != 100}


def test_common_lines_are_cut_in_hosts_of_any_size(spark):
    rng = random.Random(6)
    notice = "All rights reserved " + sentence(rng, 10)
    rows = [(i, sentence(rng, 80) + (f"\n{notice}" if i < 50 else ""), "a") for i in range(1000)]
    report = {r.doc_id: r for r in line_quality.quality_report(table(spark, rows)).collect()}
    assert all(r.kept and r.cut_chars == (len(notice) if i < 50 else 0) for i, r in report.items())


def test_near_copies_are_not_taken_for_common_lines(spark):
    rng = random.Random(7)
    lines = [sentence(rng, 70) for _ in range(3)]
    rows = [(i, "\n".join([*lines, f"Copy {i}"]), "a") for i in range(100)]
    for i in range(100, 300):
        words = [line.split() for line in lines]
        words[i % 3][rng.randrange(70)] = f"changed{i}"
        rows.append((i, "\n".join(map(" ".join, words)), "a"))
    report = line_quality.quality_report(table(spark, rows)).collect()
    assert len(report) == 300 and all(r.kept and r.cut_chars == 0 for r in report)


@pytest.mark.parametrize("own_words", [12, 22])
def test_pages_that_are_mostly_menu_are_rejected(spark, own_words):
    rng = random.Random(own_words)
    menu = "\n".join(sentence(rng, 10) for _ in range(8))
    pages = [(i, f"{menu}\n{sentence(rng, own_words)}", "a") for i in range(300)]
    report = line_quality.quality_report(table(spark, pages)).collect()
    assert len(report) == 300 and not any(r.kept or r.base_failed for r in report)


def test_short_lines_of_good_texts_stay(spark):
    """Made-up texts of one host; some hold a heading and a closing brace on lines of their own."""
    rng = random.Random(12)
    rows = [(i, sentence(rng, 70) + ("\nReferences\n}\n" + sentence(rng, 9) if i < 60 else ""), "a") for i in range(1000)]
    docs = table(spark, rows)
    assert {r.doc_id: r.text for r in line_quality.keep_good_texts(docs).collect()} == {i: t for i, t, _ in rows}


def test_hosts_are_told_apart_while_their_lines_are_counted(spark, monkeypatch):
    """Made-up texts of three hosts, one without a name, that share a notice; each text comes twice."""
    rng = random.Random(14)
    shuffled = {}

    def watched(df, name):
        shuffled[name] = shuffled_types(df._jdf.queryExecution().executedPlan())
        return staged(df, name)

    monkeypatch.setattr(line_quality, "staged", watched)
    notice = "All rights reserved " + sentence(rng, 10)
    holders = {"a": 30, None: 25, "b": 19}
    rows = [(f"{host}{i}", sentence(rng, 80) + f"\n{notice}\n{notice.upper()}" * (i < n), host) for host, n in holders.items() for i in range(60)]
    docs = spark.createDataFrame(rows + rows, "doc_id string, text string, source string")
    cut = sorted((r.doc_id, r.cut_chars) for r in line_quality.quality_report(docs).collect())
    assert cut == sorted((i, 2 * len(notice) * (notice in t and host != "b")) for i, t, host in rows + rows)
    assert shuffled["frequent-lines"] and not any("string" in types for types in shuffled["frequent-lines"])


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    marks = {i: plain.fingerprint(t) for i, t, _ in odd_rows}
    roots = plain.groups(marks, 2)
    got = Counter(map(tuple, simhash.near_duplicates(odd_docs).collect()))
    assert got == Counter((i, f"{marks[i]:016x}", roots[i]) for i, _, _ in odd_rows)
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash.keep_one_of_each(no_docs).collect() == []


def test_different_texts_stay_without_ids_of_their_own(spark):
    rng = random.Random(3)
    texts = [sentence(rng, 200) for _ in range(9)]
    ids = [None] * 4 + [7] * 4 + [8]
    rows = [(i, t, "s") for i, t in zip(ids, texts)]
    copies = [(None, texts[0], "s"), (7, texts[4], "s"), (None, texts[8], "s"), (9, texts[1], "s")]
    kept = Counter((r.doc_id, r.text) for r in simhash.keep_one_of_each(table(spark, rows + copies)).collect())
    assert kept == Counter((9 if t == texts[1] else i, t) for i, t, _ in rows)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bucket_links_are_all_close_pairs(radius):
    rng = np.random.default_rng(radius)
    keys = np.sort(rng.integers(0, 6, 700))
    marks = rng.integers(0, 4, 700).astype(np.uint64) << np.uint64(40) | rng.integers(0, 256, 700).astype(np.uint64)
    a, b = simhash.bucket_links(keys, marks, radius)
    want = sum(
        int((np.bitwise_count(marks[i + 1 :][keys[i + 1 :] == keys[i]] ^ marks[i]) <= radius).sum()) for i in range(700)
    )
    assert len(a) == want and (np.bitwise_count(a ^ b) <= radius).all()


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 3)
    rng = random.Random(2)
    marks = {i: sum(1 << b for b in rng.sample(range(12), 4)) for i in range(60)} | {99: (1 << 64) - 1}
    fps = spark.createDataFrame([(simhash._signed(m),) for m in set(marks.values())], "fp long")
    for radius in (1, 2):
        links = [(r.a % 2**64, r.b % 2**64) for r in simhash.fingerprint_links(fps, radius).collect()]
        assert all((a ^ b).bit_count() <= 2 * radius for a, b in links)
        ids = {m: m for m in marks.values()}
        want = plain.groups(ids, radius)
        root = dict(ids)
        for _ in ids:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        assert root == want


def test_personal_data_of_fixed_form(spark):
    # Identifiers made up for the test.
    texts = [
        None, "", "a@b", "x@y.z_q@w.e, a.b+c@d-e.f.g.", "@@a@b.c@d.e", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.4",
        "4111 1111 1111 1111, 4111-1111-1111-1112 and 41111111111111111111111", "+1 (555) 010-9999 +49 30 1234 +1",
        "1" * 2_000 + "." + "a" * 2_000 + "@", "é +44 20 7946 0958 mail é.a@b.cd",
    ]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in personal_data.personal_data(table(spark, rows)).collect()}
    for i, text, _ in rows:
        found = plain.personal(text)
        counts = tuple(sum(k == kind for _, k, _ in found) for kind in range(4))
        assert (got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone) == counts, text[:40]
        assert got[i].base_sha256 == plain.digest(found)


@pytest.mark.parametrize("unit", ["1", "a", "a@", "+1", "1.", "ab:", "(at) b", "the software.\n", " ", "-"])
def test_long_unbroken_texts_take_linear_time(unit):
    text = unit * (400_000 // len(unit)) + " 10.0.0.1"
    start = time.process_time()
    fixed, _ = personal_data.scan(text)
    assert fixed[-1]["end"] == len(text)
    assert licences.LicenceIndex(licences.LICENCE_TEXTS, 0.8).matches(text) == []
    assert time.process_time() - start < 30


def test_trusted_contexts_reveal_other_forms(spark, no_docs):
    # Numbers made up for the test.
    rows = [(i, f"please call me at +1 (555) 010-{1000 + i} today", "s") for i in range(12)]
    rows += [(50, "please call me at (555) 010-7777 today", "s"), (51, "order number was (555) 010-7777 today", "s")]
    docs = table(spark, rows)
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    assert spans[50] == "phone:18:32" and spans[51] == ""
    clean = personal_data.without_personal_data(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] == texts[50] == "please call me at [PHONE] today" and texts[51] == rows[-1][1]
    assert personal_data.without_personal_data(no_docs).collect() == []


@pytest.mark.parametrize("label", ["Phone: ", "Name: A. Smith\n  Fax - ", "\n* Tel.: "])
def test_one_word_labels_are_contexts(spark, label):
    # Numbers made up for the test.
    rows = [(i, f"{label}+1 (555) 010-{1000 + i}\nBye", "s") for i in range(12)]
    rows += [(50, f"{label}(555) 010-7777\nBye", "s"), (51, "Order: (555) 010-7778\nBye", "s")]
    texts = {r.doc_id: r.text for r in personal_data.without_personal_data(table(spark, rows)).collect()}
    assert texts[0] == texts[50] == f"{label}[PHONE]\nBye" and texts[51] == rows[-1][1]


def test_revealed_values_make_further_contexts_trusted(spark):
    # Numbers made up for the test.
    fixed, loose = (lambda i: f"+1 (555) 010-{1000 + i}"), (lambda i: f"(555) 010-{2000 + i}")
    texts = [f"please call me at {fixed(i)}" for i in range(90)] + [f"please call me at {loose(i)}" for i in range(9)]
    texts += [f"text or fax to {loose(i)}" for i in range(10)]
    # Too few of these are known for their context to vouch for the rest.
    texts += [f"our part number {fixed(i)}" for i in range(11)] + [f"our part number {loose(i)}" for i in range(100, 109)]
    docs = table(spark, [(i, t, "s") for i, t in enumerate(texts)])
    spans = {texts[r.doc_id]: r.spans for r in personal_data.personal_data(docs).collect()}
    assert spans[f"text or fax to {loose(9)}"] == "phone:15:29"
    assert all(bool(s) == ("part" not in t or "+" in t) for t, s in spans.items())


def test_licence_statements(spark):
    mit = licences.LICENCE_TEXTS["MIT"][2]
    rows = [
        (1, "Some words.\nReleased under the MIT license", "s"), (2, "It was released under the old bridge.", "s"),
        (3, "Intro.\n" + mit.replace(". ", ".\n").replace("free of charge", "at no charge") + "\nEnd.", "s"),
        (4, None, "s"), (5, "", "s"), (6, "license " * 30_000, "s"),
    ]
    got = [(r.doc_id, r.licence, r.dice > 0.9) for r in licences.licence_statements(table(spark, rows)).collect()]
    assert sorted(got) == [(1, "MIT", True), (3, "MIT", True)]


def test_licence_notices_are_found_within_sentences():
    index = licences.LicenceIndex(licences.LICENCE_TEXTS, 0.8)
    notice = "licensed under the MIT License"
    for text in (f"This project is {notice}.", f"It is {notice}.", f"As all know, the old tool is {notice} and was made by us."):
        assert [(m["licence"], text[m["start"] : m["end"]], m["dice"]) for m in index.matches(text)] == [("MIT", notice, 1)]
    # Four bigrams of the text and two others: 2 * 4 / (4 + 6) is just the limit.
    assert licences.LicenceIndex({"X": ["a b c d e"]}, 0.8).matches("a b x b c d e")[0]["dice"] == 0.8


def test_related_licences_are_told_apart():
    index = licences.LicenceIndex(licences.LICENCE_TEXTS, 0.8)
    stated = lambda text: [m["licence"] for m in index.matches(text)]
    for name, licence in [("", "GPL-3.0"), ("Lesser ", "LGPL-3.0"), ("Affero ", "AGPL-3.0")]:
        assert stated(f"This work is licensed under the GNU {name}General Public License, version 3.") == [licence]
    assert stated("It is licensed under the BSD 2-Clause License.") == ["BSD-2-Clause"]
    for licence, texts in licences.LICENCE_TEXTS.items():
        for text in texts:
            assert stated(f"Some words before.\n{text}\nAnd some after.") == [licence], text[:80]


@pytest.mark.parametrize("text, licence", [
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("License: MIT", "MIT"),
    ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("Distributed under the terms of the GNU GPL v3.", "GPL-3.0"), ("It is free under the LGPLv2.1 for all.", "LGPL-2.1"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"), ("License: CC-BY-NC-ND-3.0", "CC-BY-NC-ND-3.0"),
    ("This program is made available under the terms of the Eclipse Public License 2.0", "EPL-2.0"),
    ("SPDX-License-Identifier: Other", None), ("The license identifier is on the first line.", None),
    ("Distributed under the terms of the GNU project.", None), ("You need a license to fish here.", None),
])
def test_short_statements(text, licence):
    index = licences.LicenceIndex(licences.LICENCE_TEXTS, 0.8)
    assert [m["licence"] for m in index.matches(f"First line.\n{text}\nLast line.")] == ([licence] if licence else [])


def test_no_licences_in_an_empty_table(no_docs):
    assert licences.licence_statements(no_docs).collect() == []


def test_licence_size_bounds_lose_no_match():
    index = licences.LicenceIndex(licences.LICENCE_TEXTS, 0.8)
    rng = random.Random(4)
    for name, template in index.templates:
        grams = set(rng.sample(sorted(template), -(-len(template) * 4 // 5)))
        dice = 2 * len(grams) / (len(grams) + len(template))
        assert (index.best(grams) is not None) or dice < 0.8, name


def test_long_runs_of_zeros_in_addresses(spark):
    zeros = "0" * 5000
    rows = [(1, f"see {zeros}.1.1.1 there", "s"), (2, f"{zeros}256.1.1.1", "s"), (3, f"9.9.{zeros}255.{zeros}", "s")]
    found = {r.doc_id: (r.n_ip, r.spans) for r in personal_data.personal_data(table(spark, rows)).collect()}
    assert found[1] == (1, "ip:4:5010") and found[2][0] == 0 and found[3] == (1, "ip:0:10008")
