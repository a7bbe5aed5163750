"""Jobs launched with paths write the tables they promise."""

from __future__ import annotations

import numpy as np

from stormgauge.operators import cleaning, factors
from stormgauge.plans import analysis, traffic
from stormgauge.sources.files import read_csv


def test_factor_study_agrees_with_its_files(spark, mid_dir, tmp_path, capsys):
    source, names = f"{mid_dir}/merged_observations.parquet", ["accidents, all", "air", "wind"]
    rows = analysis.run_factor_study(spark, source, str(tmp_path), names).collect()
    load = read_csv(spark, f"{tmp_path}/loadings.csv").toPandas().set_index("variable")
    assert list(load.columns) == names and sorted(load.index) == sorted(factors.ANALYSIS_MEASURES)
    explained = (load.to_numpy() ** 2).sum(axis=0)
    np.testing.assert_allclose([r.explained_variance for r in rows], explained, rtol=1e-9)
    np.testing.assert_allclose([r.explained_share for r in rows], explained / 9, rtol=1e-9)
    assert list(explained) == sorted(explained, reverse=True)
    assert [r.top_variables for r in rows] == [load[n].sort_values(ascending=False).index[:3].tolist() for n in names]
    # The loadings explain the correlations as well as three factors can: what is left is small.
    measures = spark.read.parquet(source).select(*factors.ANALYSIS_MEASURES).toPandas()
    want = measures.fillna(measures.median()).corr()
    left = want.to_numpy() - load.loc[want.index].to_numpy() @ load.loc[want.index].to_numpy().T
    np.fill_diagonal(left, 0)
    assert (left**2).sum() < 0.1 * ((want.to_numpy() - np.eye(9)) ** 2).sum()
    eigen = read_csv(spark, f"{tmp_path}/eigenvalues.csv").toPandas()
    np.testing.assert_allclose(eigen["eigenvalue"], np.sort(np.linalg.eigvalsh(want))[::-1], rtol=1e-6)
    assert (eigen["retained"] == (eigen["eigenvalue"] > 1)).all()
    pairs = read_csv(spark, f"{tmp_path}/correlations.csv").toPandas().pivot(index="variable", columns="other", values="r")
    np.testing.assert_allclose(pairs.loc[want.index, want.index], measures.corr(), rtol=1e-6)
    adequacy = read_csv(spark, f"{tmp_path}/adequacy.csv").toPandas()
    assert len(adequacy) == 10 and adequacy["kmo"].between(0, 1).all()
    assert analysis.main([]) == 2 and "usage" in capsys.readouterr().err


def test_traffic_cleaners_from_path_to_path(spark, small_dir, tmp_path, capsys):
    source, out = f"{small_dir}/traffic_readings.parquet", f"{tmp_path}/silver.parquet"
    assert traffic.main([source, out]) == 0
    present = spark.read.parquet(out).count()
    # The legacy table replaces the one written before.
    assert traffic.main(["--legacy", source, out]) == 0
    legacy = spark.read.parquet(out)
    want = cleaning.clean_traffic_legacy_frame(spark.read.parquet(source))
    assert legacy.exceptAll(want).count() == 0 and legacy.count() == want.count() and present > 0
    assert {r.city for r in legacy.select("city").distinct().collect()} == {"London"}
    assert traffic.main(["--old", source, out]) == 2 and "usage" in capsys.readouterr().err
