"""Mix document sources to target weights by systematic sampling.

Every source gets a share of the mix in proportion to its weight, at most
``MOST_COPIES`` times its own size; what exceeds that goes to the other sources
by weight.  Each document of a source then expects ``target / source size``
copies.  Expected copies are summed along the source's documents in order of
size, one random offset is added, and a document is taken once for every whole
number its interval of the running sum crosses.  The order by size keeps the
words taken close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormgauge.llm.tables import with_ranks, with_row_ids
from stormgauge.llm.words import WORD_PATTERN
from stormgauge.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MOST_COPIES = 2
OFFSET_SEED = 11


def word_count(text: str):
    """Words of a text column as a long; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """Target size of each source, from one row ``(source, source_size)`` per source.

    Weights repeat along the sources in code-point order, null last.  A source
    is capped when ``level * weight`` exceeds ``MOST_COPIES`` times its size;
    the common level is the largest of those left over by capping the first k
    sources in order of size per weight.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_room = everything.orderBy(F.col("room") / F.col("weight"), "place")
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    return (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * F.lit(float(MOST_COPIES)))
        .withColumn("level", left / F.sum("weight").over(later))
        .withColumn("level", F.max("level").over(everything))
        .select("source", "place", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target"))
    )


def with_copies(docs: DataFrame, seed: int = OFFSET_SEED) -> DataFrame:
    """Add to documents ``(doc_id, source, size, ...)`` their source's size and target, and the copies the mix takes.

    Null sources form one source.  Documents without words take copies like any
    other, which add nothing.  Equal rows are separate documents.  The result
    depends only on the rows and the seed.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
    same = docs["source"].eqNullSafe(targets["source"])
    known = docs.join(targets, same).drop(targets["source"])
    ranked = with_ranks(known, "place", ["size", "doc_id"], "rank")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = F.floor((F.col("rank") + 1) * rate + offset) - F.floor(F.col("rank") * rate + offset)
    # A rate just under the limit can round up to one copy more.
    copies = F.least(crossed, F.lit(MOST_COPIES))
    return ranked.withColumn("copies", copies).drop("place", "rank")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns.

    Only identifiers, sources and sizes are ranked; the texts are joined back
    to the copies taken of them.  Identifiers may be null or repeated.
    """
    numbered = with_row_ids(docs, "doc_id")
    ranked = with_copies(numbered.select(F.col("_row").alias("doc_id"), "source", word_count("text").alias("size")))
    taken = ranked.where("copies > 0").select(F.col("doc_id").alias("_row"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_taken"))
    return numbered.join(taken, "_row").withColumn("_copy", F.explode("_taken")).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its size in words, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
