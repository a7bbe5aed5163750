"""The compression classifier on held-out labels and on odd texts."""

from __future__ import annotations

from stormgauge.llm import quality


def test_quality_of_held_out_texts(spark, data_root):
    labels, texts = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("labels", "documents"))
    model = quality.fit(texts, labels)
    held = quality.with_scores(texts, model).join(labels, "doc_id").where(quality.fold("doc_id") == 1).select("score", "quality").toPandas()
    right = (held["score"] >= 0.5) == held["quality"]
    assert right.mean() >= 0.97 and right[held["quality"] == 0].mean() >= 0.9
    # Of texts with a score near 0.9, about nine in ten are good.
    assert abs(held["score"].mean() - held["quality"].mean()) < 0.03


def test_odd_texts_and_labels(spark):
    # Invented texts; every one of them is judged, whatever it is labelled.
    texts = [None, "", " ", "é" * 5000, "word " * 200_000, "A plain sentence.", "A plain sentence."]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, sizes double")
    every = spark.createDataFrame([(i, i % 2) for i in range(7)], "doc_id long, quality int")
    for labels in (every, every.where("quality = 1"), every.limit(0), every.selectExpr("doc_id", "cast(null as int) quality")):
        model = quality.fit(docs, labels)
        rows = quality.with_scores(docs, model).orderBy("doc_id").collect()
        assert len(rows) == 7 and rows[0].sizes == 0.5 and all(0 <= r.score <= 1 for r in rows)
        assert rows[0].score == rows[1].score and rows[5].score == rows[6].score
    assert quality.with_scores(docs.limit(0), quality.fit(docs.limit(0), every)).count() == 0
