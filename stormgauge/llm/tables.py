"""Tables kept in the cluster's shared folder, and ranks that no single task has to count."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgauge.session import run_dir


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes a query's shuffle files as soon as the query ends."""
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)


@contextmanager
def unmatched_left_out(spark: SparkSession, keys: int) -> Iterator[None]:
    """Inside, joins with a filtered table of ``keys`` rows exchange both sides, but few rows that find no match.

    Spark tells them by a Bloom filter of one byte for each key, which it otherwise
    builds only for very large tables.
    """
    bloom = "spark.sql.optimizer.runtime.bloomFilter."
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        f"{bloom}applicationSideScanSizeThreshold": 0,
        f"{bloom}creationSideThreshold": 1 << 40,
        f"{bloom}expectedNumItems": max(1, keys),
        f"{bloom}numBits": max(64, 8 * keys),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


_WRITTEN: set[str] = set()
_CELLS_PER_KEY = 16


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    The rows are then fixed: later jobs read them instead of computing them
    again, also after an executor is lost.  The shuffle files behind them are
    removed.
    """
    folder = run_dir(df.sparkSession, purpose)
    path = f"{folder}/table"
    _WRITTEN.add(folder.rsplit("/", 1)[1])
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` wrote in this run and that no later step reads."""
    for table in tables:
        context = table.sparkSession.sparkContext
        for path in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if path.split("/")[-2] in _WRITTEN:
                place = context._jvm.org.apache.hadoop.fs.Path(path)
                place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)


def tells_rows_apart(df: DataFrame, column: str) -> bool:
    """Whether ``column`` holds no null and no value twice."""
    with shuffles_removed(df.sparkSession):
        return df.groupBy(column).agg(F.count("*").alias("_rows")).where(F.col(column).isNull() | (F.col("_rows") > 1)).count() == 0


def with_row_ids(df: DataFrame, column: str) -> DataFrame:
    """Add ``_row``, which is never null and differs in every row, equal rows included.

    It is ``column`` itself where that tells the rows apart.  Otherwise the rows
    are numbered in the order of ``column``, nulls last, and stored, so that
    every later job sees the same numbers.
    """
    if tells_rows_apart(df, column):
        return df.withColumn("_row", F.col(column))
    # The place in the input spreads rows of one value over partitions.
    order = F.col(column).asc_nulls_last(), F.col("_at")
    placed = df.withColumn("_at", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(placed.drop("_at").withColumn("_row", F.monotonically_increasing_id()), "numbered")


def without_rows(df: DataFrame, gone: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the table ``gone``; neither holds null keys.

    A broadcast bitmap marks the hash cells of the keys that go.  Rows in other
    cells stay where they are, so wide rows are exchanged only where they go or
    share a cell with one that does.
    """
    gone = stored(gone.select(key), "gone")
    cell = F.pmod(F.xxhash64(key), F.lit(_CELLS_PER_KEY * max(1, gone.count())))
    bucket, bit = F.bitmap_bucket_number(cell), F.bitmap_bit_position(cell)
    marks = gone.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substr("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    placed = df.join(F.broadcast(marks), bucket == F.col("_bucket"), "left")
    doubtful = placed.where(marked).select(df.columns).join(gone, key, "left_anti")
    return placed.where(~marked).select(df.columns).union(doubtful.select(df.columns))


def with_ranks(df: DataFrame, group: str, order: list[str], rank: str) -> DataFrame:
    """Number the rows of every ``group`` from 0 without gaps, in the given order.

    ``group`` holds no nulls.  Rows are range-partitioned and sorted once; each
    partition numbers its own rows, and the counts of earlier partitions, one row
    per group and partition, are added.  A group of any size is spread over
    partitions.  All columns are carried; rows equal in all order columns take
    neighbouring ranks.
    """
    keys = [group, *order]
    placed = stored(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        "ranks",
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "_part")
        .agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
        .select(group, "_part", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    )
    return placed.join(starts, [group, "_part"]).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(rank))
