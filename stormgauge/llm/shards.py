"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a key made of a hash of their text and then of their
identifier.  Exact bytes are counted in 1,024 key ranges at once; the range that
holds a wanted boundary is cut into 1,024 again until the boundary is close
enough.  Only counts reach the driver, and the documents are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored, with_ranks
from stormgauge.sources.tables import read_table

SHARDS = 8
STEP_BITS = 10
TEXT_STEPS = 4
KEY_BITS = STEP_BITS * (TEXT_STEPS + 2)

#: Largest error of a boundary as a share of a shard's bytes, and the larger one borne to keep equal texts together.
TOLERANCE = 0.001
GROUP_TOLERANCE = 0.05


def shard_key(text: str, doc_id: str):
    """A 60-bit key: 40 bits from the text, so equal texts are neighbours, then 20 bits from the identifier."""
    id_bits = KEY_BITS - STEP_BITS * TEXT_STEPS
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - STEP_BITS * TEXT_STEPS)
    return F.shiftleft(high, id_bits).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - id_bits))


def find_splitters(rows: DataFrame, shards: int = SHARDS) -> list[int]:
    """Keys at which shards 1, 2, ... begin, from rows ``(key, size)``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    # For each boundary not yet fixed: the range that holds it and the bytes below that range.
    open_ranges = {s: (0, 0) for s in range(1, shards)} if total else {}
    splitters = dict.fromkeys(range(1, shards), 0)
    for step in range(1, KEY_BITS // STEP_BITS + 1):
        if not open_ranges:
            break
        shift = KEY_BITS - STEP_BITS * step
        inside = F.shiftright("key", shift + STEP_BITS).isin(sorted({r for r, _ in open_ranges.values()}))
        counted = rows.where(inside).groupBy(F.shiftright("key", shift).alias("range")).agg(F.sum("size").alias("bytes")).collect()
        held = sorted((r["range"], r["bytes"]) for r in counted)
        allowed = share * (GROUP_TOLERANCE if step == TEXT_STEPS else TOLERANCE)
        for s, (parent, below) in list(open_ranges.items()):
            for piece, size in (x for x in held if x[0] >> STEP_BITS == parent):
                if below + size >= s * share:
                    break
                below += size
            over, under = below + size - s * share, s * share - below
            splitters[s] = (piece + (over < under)) << shift
            open_ranges[s] = (piece, below)
            if min(over, under) <= allowed:
                del open_ranges[s]
    return [splitters[s] for s in range(1, shards)]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to documents ``(doc_id, key, size, ...)``.

    Equal texts share a shard unless their group alone would move a boundary by
    more than ``GROUP_TOLERANCE`` of a shard.  An empty table stays empty.
    """
    rows = stored(docs, "sized")
    shard = sum(((F.col("key") >= k).cast("int") for k in find_splitters(rows, shards)), F.lit(0))
    return with_ranks(rows.withColumn("shard", shard), "shard", ["key", "doc_id"], "slot")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and place in it; sizes are the text's UTF-8 bytes plus one."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", size.alias("size"), crc.alias("text_crc32"), shard_key("text", "doc_id").alias("key"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
