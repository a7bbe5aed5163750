"""Shared pieces of the traffic streams: the source, the control stream and run helpers."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormgauge.functions.text import strip
from stormgauge.functions.times import epoch_micros, from_epoch_micros, parse_timestamp
from stormgauge.sources.tables import TRAFFIC_COLUMNS, TRAFFIC_SCHEMA

MARKER = "__end_of_input"


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it may exceed the memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def traffic_stream(spark: SparkSession, source: str) -> DataFrame:
    """The raw traffic feed as a file stream of Parquet files.

    ``source`` is a folder of Parquet files, or one Parquet file (its folder is
    watched with a filter on its name).  All files that wait are read together:
    in parallel, and without one of them making the rows of another late, since
    files need not come in the order of their readings.
    """
    reader = spark.readStream.schema(TRAFFIC_SCHEMA)
    path = source.rstrip("/")
    if path.endswith(".parquet") and _is_local(path) and os.path.isfile(path.removeprefix("file:")):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def control_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    """End-of-input markers written by :func:`finish`, with the traffic schema."""
    if _is_local(control_dir):
        os.makedirs(control_dir.removeprefix("file:"), exist_ok=True)
    else:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(control_dir)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return spark.readStream.schema(TRAFFIC_SCHEMA).parquet(control_dir)


def counted_readings(spark: SparkSession, source: str, control_dir: str, year: int, lateness: str) -> DataFrame:
    """Readings that count: a time in ``year``, a non-empty trimmed city, exact copies once.

    Returns the raw columns plus ``ts`` (parsed wall-clock time), ``event_time``
    (the same wall time as an instant on the UTC axis, which the watermark
    needs) and ``city_key`` (trimmed city); the watermark is set on
    ``event_time`` and markers pass it and are then removed.
    """
    data = traffic_stream(spark, source).withColumn(MARKER, F.lit(False))
    ctrl = control_stream(spark, control_dir).withColumn(MARKER, F.lit(True))
    both = data.unionByName(ctrl)
    ts = parse_timestamp(F.col("date_time"))
    city = strip(F.col("city"))
    # Exploded, so that the filter below uses the parsed time instead of parsing it again.
    parsed = both.select(*TRAFFIC_COLUMNS, F.explode(F.array(ts)).alias("ts"), city.alias("city_key"), MARKER)
    usable = F.col(MARKER) | (
        F.col("ts").isNotNull() & (F.year("ts") == year) & F.col("city_key").isNotNull() & (F.col("city_key") != "")
    )
    timed = parsed.where(usable).withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("ts"))))
    timed = timed.withWatermark("event_time", lateness)
    # The state holds a digest of each reading, not its texts.
    digest = F.sha2(F.to_json(F.struct(*TRAFFIC_COLUMNS)), 256)
    unique = timed.withColumn("_digest", F.unhex(digest)).dropDuplicates(["_digest", "event_time", MARKER])
    return unique.where(~F.col(MARKER)).drop(MARKER, "_digest")


def marker_time(year: int, lateness_days: int) -> str:
    """A time far enough after ``year`` that the watermark passes every window of it."""
    t = dt.datetime(year + 1, 1, 1) + dt.timedelta(days=lateness_days + 2)
    return t.strftime("%Y-%m-%d %H:%M")


def finish(spark: SparkSession, control_dir: str, when: str) -> None:
    """Append one end-of-input marker row (time ``when``) to the control folder."""
    row = {c: None for c in TRAFFIC_COLUMNS}
    row["date_time"] = when
    spark.createDataFrame([row], TRAFFIC_SCHEMA).coalesce(1).write.mode("append").parquet(control_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def lateness_days(lateness: str) -> int:
    """Whole days in a watermark delay such as ``'7 days'`` (rounded up)."""
    amount, unit = lateness.split()
    n = float(amount)
    unit = unit.lower().rstrip("s")
    scale = {"day": 1.0, "hour": 1 / 24, "minute": 1 / 1440, "week": 7.0}[unit]
    return int(-(-n * scale // 1))


def wall_time(instant: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` of an instant on the UTC axis."""
    return from_epoch_micros(F.unix_micros(instant))
