"""Scores of blank and very long texts, wherever they stand."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from stormgauge.llm import toxicity


@pytest.fixture(scope="module")
def net():
    # Invented words; "vile" stands for insults.
    texts = [f"a plain line number {k % 7} of nice words" + " vile thing" * (k % 2) for k in range(200)]
    words, which, firsts = toxicity.text_words(pa.array(texts))
    rows = np.split(words[which], firsts[1:-1])
    net = toxicity.train(rows, np.arange(200) % 2)
    toxicity.set_thresholds(net, rows, np.arange(200) % 2)
    return net


@pytest.mark.parametrize("blank", [None, "", " \t", "!?"])
def test_blank_texts_in_any_place(net, blank):
    texts = ["so vile a thing", blank, "nice words", blank, blank]
    together = net.scores(*toxicity.text_words(pa.array(texts, pa.string())))
    alone = np.concatenate([net.scores(*toxicity.text_words(pa.array([t], pa.string()))) for t in texts])
    np.testing.assert_allclose(together, alone, rtol=1e-5)
    assert together[0] > 0.5 > together[2]


def test_blocks_do_not_change_scores(net, monkeypatch):
    texts = pa.array(["nice words " * 500 + "vile thing " + "of nice words " * 300, None, "a plain line", "vile", ""] * 3)
    whole = net.scores(*toxicity.text_words(texts))
    for size in (4, 7, 64):
        monkeypatch.setattr(toxicity, "POSITIONS_AT_ONCE", size)
        np.testing.assert_allclose(net.scores(*toxicity.text_words(texts)), whole, rtol=1e-5)


def test_training_on_blank_texts(spark):
    docs = spark.createDataFrame([(i, (None, "", "vile words", "nice words")[i % 4]) for i in range(40)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 2)) for i in range(40)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).columns == ["doc_id", "text"]
    assert toxicity.with_scores(docs, toxicity.fit(docs, labels)).where("score between 0 and 1").count() == 40


@pytest.mark.parametrize("texts_per_copy", [4096, 40])
def test_long_texts_are_learnt_from(spark, monkeypatch, texts_per_copy):
    """Every labelled text counts, whole; here all of them exceed 32 KB, and the word that tells stands last."""
    monkeypatch.setattr(toxicity, "TEXTS_PER_COPY", texts_per_copy)
    # Invented texts; "vile" stands for insults.
    rows = [(i, f"plain line {i % 7} of nice words " * 1200 + ("vile thing" if i % 2 else "good thing"), i % 2) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    net = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    short = spark.createDataFrame([(0, "a good thing"), (1, "a vile thing")], "doc_id long, text string")
    for texts in (docs, short):
        assert all((r.score >= 0.5) == (r.doc_id % 2) for r in toxicity.with_scores(texts, net).collect())
