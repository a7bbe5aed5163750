"""Exact duplicates by merging sorted runs of text digests along a tree.

Each part of the input makes a run: its distinct digests with the identifier
that stays and the number of rows.  Runs are merged ``FAN_IN`` at a time, round
by round, until one run holds every digest once; repeats collapse in each part
before they are exchanged.  The answer then travels down the same tree, so a
text with any number of copies never meets in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored, with_row_ids, without_rows
from stormgauge.sources.tables import read_table

FAN_IN = 16
ROUNDS = 2


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    text = F.col(text) if isinstance(text, str) else text
    # lower() is much faster, and the same where every character is one byte.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def merge_runs(rows: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to rows ``(doc_id, digest, run)``, runs numbered below ``FAN_IN ** ROUNDS``."""
    levels = [rows.groupBy("run", "digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    for _ in range(ROUNDS):
        run = F.floor(F.col("run") / FAN_IN).alias("run")
        levels.append(levels[-1].groupBy(run, "digest").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    merged = levels.pop()
    for below in [*levels[::-1], rows]:
        merged = below.drop("keep_id", "group_size").withColumn("above", F.floor(F.col("run") / FAN_IN) if below is not rows else F.col("run")).join(
            merged.withColumnRenamed("run", "above"), ["above", "digest"]
        ).drop("above")
    return merged.drop("run")


def merge_copies(docs: DataFrame, row: Column) -> DataFrame:
    """``merge_runs`` over the texts; ``doc_id`` and ``keep_id`` are pairs of ``doc_id`` and ``row``, which differs in every row."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    run = F.pmod(F.spark_partition_id(), F.lit(FAN_IN**ROUNDS)).cast("long")
    # Null is the smallest identifier, so it stays only where a text has no other.
    pair = F.struct("doc_id", row.alias("row")).alias("doc_id")
    return merge_runs(stored(docs.select(pair, F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), run.alias("run")), "digests"))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document ``(doc_id, text)``: the identifier that stays of its group, the group's size and digest.

    Texts are equal when identical after lower-casing A-Z; null is the empty
    text.  One row with the largest ``doc_id`` stays, also where identifiers are
    null or repeated.  Rows that repeat an identifier are counted one by one.
    Other columns are ignored.
    """
    merged = merge_copies(docs, F.monotonically_increasing_id())
    kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return merged.select("doc_id.doc_id", F.col("keep_id.doc_id").alias("keep_id"), "group_size", kept, F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each text, with its own columns; identifiers may be null or repeated."""
    docs = with_row_ids(docs, "doc_id")
    copies = merge_copies(docs, F.col("_row")).where("doc_id <> keep_id").select(F.col("doc_id.row").alias("_row"))
    return without_rows(docs, copies, "_row").drop("_row")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return find_copies(read_table(spark, data_dir, "documents"))
