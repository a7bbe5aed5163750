"""Corpus jobs against brute-force versions, on small rows that hold the odd cases."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormgauge.llm import exact_copies, licences, mixing, packing, personal_data, shards, similar_vectors, toxicity, url_rules, words
from stormgauge.llm.graph import components

WORD = re.compile(words.WORD_PATTERN)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, run string, size string, rank string"


def lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def made_up_texts() -> list[str | None]:
    """Invented documents: copies, near copies, empty, null, short and very long ones."""
    rng = random.Random(1)

    def word() -> str:
        return "".join(rng.choices("abcdefgéß", k=rng.randint(2, 7)))

    texts: list[str | None] = [None, "", "  \t\n", "one", "ONE", "one two three", "Éa b", "éa b", "x" * 3000]
    for size in (30, 60, 200, 9000):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 2, size // 20, size // 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    return texts + [" ".join(word() for _ in range(40)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with clashing extra columns, null sources among them."""
    rows = [(7 * i % 997, t, None, (None, "b", "a", "é")[i % 4], None, "x", "y", "z", "r") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    rows = docs.collect()
    groups: dict[str, list[int]] = {}
    for r in rows:
        groups.setdefault(lower(r.text or ""), []).append(r.doc_id)
    got = {r.doc_id: tuple(r)[1:] for r in exact_copies.find_copies(docs).collect()}
    for r in rows:
        text = lower(r.text or "")
        ids = groups[text]
        assert got[r.doc_id] == (max(ids), len(ids), r.doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest())
    assert sorted(r.doc_id for r in exact_copies.drop_copies(docs).collect()) == sorted(map(max, groups.values()))
    assert exact_copies.find_copies(empty).count() == 0


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 3), (9, 8), (8, 7), (2, 1), *((k, k + 1) for k in range(20, 60))]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7} | dict.fromkeys(range(20, 61), 20)


def test_source_mix(docs, empty):
    narrow = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.with_copies(narrow).collect()
    sizes = {r.doc_id: len(WORD.findall(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = {r.source: (r.source_size, r.target) for r in rows}
    assert math.isclose(sum(t for _, t in by_source.values()), 1.5 * sum(sizes.values()))
    level = {s: t / w for (s, (_, t)), w in zip(sorted(by_source.items(), key=lambda x: (x[0] is None, x[0] or "")), (3, 1, 2, 3), strict=True)}
    free = [level[s] for s, (size, target) in by_source.items() if target < 2 * size]
    assert free and max(free) - min(free) < 1e-6 * max(free)
    for source, (_, target) in by_source.items():
        mine = [r for r in rows if r.source == source]
        assert all(0 <= r.copies <= 2 for r in mine)
        assert abs(sum(r.copies * r["size"] for r in mine) - target) <= 2 * max(r["size"] for r in mine)
    assert sorted(rows) == sorted(mixing.with_copies(narrow.repartition(3)).collect())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix_documents(empty).count() == 0


def test_shards(spark, empty):
    rng = random.Random(3)
    rows = [(i, rng.randint(1, 500), rng.randrange(1 << 60), "x") for i in range(4000)] + [(5000 + i, 400, 77 << 20, "x") for i in range(1500)]
    got = shards.assign_shards(spark.createDataFrame(rows, "doc_id long, size long, key long, part string")).collect()
    held = [[r for r in got if r.shard == s] for s in range(8)]
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    assert len(got) == len(rows)
    assert shards.assign_shards(empty.select("doc_id", F.lit(1).alias("size"), F.lit(1).cast("long").alias("key"))).count() == 0


def test_packing_is_an_exact_cut(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs).collect()
    texts, used = {r.doc_id: r.text or "" for r in docs.collect()}, {}
    assert {r.doc_id for r in rows} == set(texts)
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, 2], 0
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        for k, r in enumerate(mine):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 1024)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(used) <= packing.fewest_sequences(np.array([r.length for r in rows])) + 1
    assert packing.pack_documents(empty).count() == 0


def test_exchange_between_groups_saves_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 20)
    lengths = [random.Random(k).randint(1, 700) for k in range(400)]
    pieces = spark.createDataFrame([(k, 0, n) for k, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack_pieces(pieces).collect()
    monkeypatch.setattr(packing, "MOST_EXCHANGES", 0)
    alone = packing.pack_pieces(pieces).select("sequence_id").distinct().count()
    assert sorted(r.doc_id for r in rows) == list(range(400))
    total: dict[int, int] = {}
    for r in rows:
        total[r.sequence_id] = total.get(r.sequence_id, 0) + r.length
    assert max(total.values()) <= 1024
    assert packing.fewest_sequences(np.array(lengths)) <= len(total) < alone


def test_packing_very_long_blanks(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a " + " " * 1_000_000 + "b", "\n" * 60_000, "plain <|endoftext|> text"]
    rows = packing.cut_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        mine = [r for r in rows if r.doc_id == doc_id]
        assert sum(r.length for r in mine) == len(ids)
        assert [r.ids_crc32 for r in mine] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in mine]


def test_page_verdicts(spark):
    want = {
        None: ("", "", None, "allow"),
        "example.org/es/x": ("", "", None, "allow"),
        "http://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/123#t": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://x.net/a.org/b": ("x.net", "/a.org/b", None, "allow"),
        "http://x.com/de/login": ("x.com", "/de/login", "com/de/", "block"),
        "http://x.net/login": ("x.net", "/login", None, "block"),
        "http://é.com?/fr/": ("é.com", "", None, "allow"),
        "http://x.org/" + "a" * 5000: ("x.org", "/" + "a" * 5000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(want)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_addresses(pages).collect()}
    assert got == dict(enumerate(want.values()))


def test_personal_data_formats():
    # Invented numbers and addresses, whole and damaged.
    parts = ["a.b@c.example.com", "x@y", "@", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (017) 555-7713", "+12", "7" * 50, "é", "a@b.c@d.e", ".", " "]
    plain = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and personal_data.passes_luhn(re.sub(r"\D", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    )
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 6)))
        want = [(m.start(), k, m.end()) for k, (pattern, holds) in enumerate(plain) for m in re.finditer(pattern, text) if holds(m[0])]
        assert personal_data.fixed_spans(text) == want


def test_long_credentials_are_matched_whole():
    # An invented credential of 1,000 characters.
    text = f"token={'a1B2-' * 200} and more"
    assert [c[:3] for c in personal_data.candidates(text, [])] == [(6, 4, 1006)]


def test_personal_data_rows(spark, docs, empty):
    # Invented credentials among ordinary assignments.
    texts = [f"so token = \"{'a1b2' * 8}\" and mail me at x{k}@example.com" for k in range(30)] + ["total: hundreds of them"] * 30
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert rows[0].spans == "secret:12:44,email:61:75"
    assert rows[0].base_sha256 == hashlib.sha256(b"email:61:75").hexdigest()
    assert rows[0].n_email == 1 and rows[40].spans == ""
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_personal_data_counts_by_kind(spark):
    # Invented addresses and numbers; several of one kind stand in a text, in any order.
    texts = ["card 4111 1111 1111 1111, host 1.2.3.4, then 5.6.7.8 and 9.9.9.9", "x@example.com y@example.com z@example.com", "call +1 (017) 555-7713", None]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows] == [(0, 3, 1, 0), (3, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0)]


def test_licences(spark, empty):
    texts = [None, "", "Some prose.\nReleased under the MIT license!", "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0\nand more", "He drove to the office of the public store.", "éé\nLicensed under CC BY-NC 4.0."]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in rows] == ["", "", "MIT", "Apache", "", "CC-BY-NC"]
    assert rows[5].spans == "CC-BY-NC:3:31"
    assert licences.scan_licences(empty).count() == 0


def test_short_licence_notices():
    want = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "BSD 2-Clause License": "BSD",
        "GNU GENERAL PUBLIC LICENSE": "GPL",
        "SPDX-License-Identifier: MIT": "MIT",
        "// SPDX-License-Identifier: LGPL-2.1-only": "LGPL",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA",
        "Eclipse Public License 2.0": "EPL",
        "GNU Affero General Public License version 3": "AGPL",
        "CC BY-ND 4.0": "CC-BY-ND",
        "CC BY-NC-ND 4.0": "CC-BY-NC-ND",
        "SPDX-License-Identifier: Zlib": "unknown",
        "Sleepycat Public License": "unknown",
        "GNU Free Documentation License version 1.3": "unknown",
        "This project is distributed under the terms of the Nokia license": "unknown",
        "Copyright 2020 A. Writer": "unknown",
        "He drove to the office of the public store.": None,
        "The doctor lost her license last year": None,
    }
    texts = pa.array([f"Some prose.\n{line}\nMore of it." for line in want])
    _, offsets = words.text_bytes(texts)
    found = {int(np.searchsorted(offsets, start, "right")) - 1: list(licences.NOTICES)[family] for start, _, family in licences.find_notices(texts, licences.train())}
    assert [found.get(k) for k in range(len(want))] == list(want.values())


def test_wrapped_licence_notices_and_repeated_rows(spark):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\r\n"
        "of this software and associated documentation files, to deal\r\n"
        "in the Software without restriction"
    )
    long = "Some prose.\n" * 100_000
    rows = [(None, f"Title\n\n{grant}\r\n\r\nMore."), (4, long + "MIT License"), (4, long + "MIT License")]
    got = [tuple(r) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()]
    end = len(long)
    assert got == [(None, "MIT", 1, f"MIT:7:{7 + len(grant)}")] + [(4, "MIT", 1, f"MIT:{end}:{end + 11}")] * 2


def test_toxicity_on_held_out_texts(spark, mid_dir, docs, empty):
    labels, texts = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("labels", "documents"))
    net = toxicity.fit(texts, labels)
    held = toxicity.with_scores(texts, net).join(labels, "doc_id").where(toxicity.fold("doc_id") == 0).select("score", "toxic").toPandas()
    assert ((held["score"] >= 0.5) == held["toxic"]).mean() >= 0.93
    scores = [r.score for r in toxicity.with_scores(docs, net).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.with_scores(docs, toxicity.fit(empty, labels)).count() == docs.count()


def test_similar_vectors_against_all_pairs(spark):
    rng, rows = np.random.default_rng(4), []
    for k in range(300):
        base = rng.normal(size=16) if k % 3 == 0 else rows[-1][1] + rng.normal(0, 0.05, 16)
        rows.append((k, base, k // 3 % 2))
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, rows[0][1].tolist(), None), (905, [1.0, 2.0], 1), (906, [], 1)]
    data = [(i, v.tolist(), label, 0) for i, v, label in rows] + [(*r, 0) for r in odd]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, cells int")).collect()}
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([x for *_, x in rows])
    true = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    found = sum(got[i][0] for i in range(300))
    assert 0.9 * true.sum() <= found and all(got[i][0] <= true[i].sum() for i in range(300))
    assert all(got[i] == (0, i) for i in range(900, 907))


def test_similar_vectors_with_null_and_repeated_identifiers(spark):
    a, b = [1.0, 2.0, 3.0, 4.0], [4.0, -1.0, 0.0, 2.0]
    rows = [(2, a, 1), (2, a, 1), (3, a, 1), (None, a, 1), (None, b, 1), (None, b, 1), (9, b, 2), (None, None, 1), (9, b, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((tuple(r) for r in similar_vectors.link_vectors(vectors).collect()), key=repr)
    want = [(2, 3, 2, True), (2, 3, 2, False), (3, 3, 2, False), (None, 3, 2, False), (None, 1, None, True), (None, 1, None, False)]
    assert got == sorted([*want, (9, 0, 9, True), (None, 0, None, True), (9, 0, 9, True)], key=repr)
    assert similar_vectors.link_vectors(vectors.limit(0)).count() == 0


def test_word_hashes_tell_words_apart():
    texts = pa.array(["Ab  cd\tab", None, "", "ef", "é É", "z" * 3_000_000 + " ab"])
    data, offsets = words.text_bytes(texts)
    starts, ends, firsts = words.word_spans(data, offsets)
    hashes = words.hash_words(data, starts, ends)
    assert np.diff(firsts).tolist() == [3, 0, 0, 1, 2, 2]
    assert hashes[0] == hashes[2] == hashes[-1] and len(set(hashes.tolist())) == 6
