"""The whole corpus pipeline on a few invented documents."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    base = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(30)]
    texts = [None, "", *base, base[0].upper(), base[1] + " more", *(["a vile text of vile words " * 8 + str(k) for k in range(30)])]
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 34)) for i in range(len(texts))], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept and not kept & set(range(34, 64))
    # Of two alike documents only one can stay.
    assert len(kept & {2, 32}) <= 1 and len(kept & {3, 33}) <= 1
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
