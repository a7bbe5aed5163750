"""Coverage by city agrees with the gold rows themselves."""

import os
from collections import Counter

from stormgauge.plans import gold
from stormgauge.session import run_dir


def test_coverage_agrees_with_gold(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = run_dir(spark, "gold")
    built, audit = gold.run_build_gold(spark, f"{base}/traffic_readings.parquet", f"{base}/weather_reports.parquet", out)
    silver = spark.read.parquet(f"{out}/silver/traffic.parquet")
    rows = {r["city"]: r for r in gold.gold_coverage(spark, base).collect()}
    assert {c: r["readings"] for c, r in rows.items()} == Counter(r["city"] for r in silver.select("city").collect())
    pairs = Counter(r["city"] for r in built.select("city").collect())
    assert {c: r["gold_rows"] for c, r in rows.items() if r["gold_rows"]} == pairs
    assert sum(pairs.values()) == audit.rows > 0
    assert all(r["matched"] <= min(r["readings"], r["gold_rows"]) and (r["matched"] > 0) == (r["gold_rows"] > 0) for r in rows.values())
