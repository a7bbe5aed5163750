"""Pack tokenised documents into as few training sequences as possible.

Documents become token ids closed by an end mark; longer ones than a sequence
are cut.  The pieces are dealt evenly to groups, and each group is packed by
best-fit decreasing.  Dual-feasible functions bound from below how many
sequences a group needs.  Groups that used more exchange the pieces of their
emptiest sequences, which fewer groups pack again, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored
from stormgauge.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_MARK = 2
PIECES_PER_GROUP = 1 << 16
MOST_EXCHANGES = 4
#: Sequences with at least this many free tokens are given up for an exchange.
ROOMY = SEQUENCE_TOKENS // 8

#: White space that is left to the slower library, since its length exceeds what the faster one can match.
LONG_BLANK = re.compile(r"\s{50000}")

#: How the byte-level vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file's content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL_TOKENS)


def cut_tokens(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of documents ``(doc_id, text)``.

    Only the first piece of a longer document may be shorter than a sequence.
    A null or empty text is the end mark alone.  ``tokenizer_dir`` defaults to
    the ``TOKENIZER_DIR`` environment variable and is read on the driver only.
    """
    contents = []
    for name in ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    vocabulary = docs.sparkSession.sparkContext.broadcast(contents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, slow = load_encoding(vocabulary.value[0]), None

        def encode(text: str) -> np.ndarray:
            nonlocal slow
            if not LONG_BLANK.search(text):
                return encoding.encode_to_numpy(text, allowed_special="all")
            slow = slow or Tokenizer.from_buffer(vocabulary.value[1])
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")

        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_MARK).astype("<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    pieces.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + capacity
            columns = list(zip(*pieces, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "piece" else pa.int64()) for c, n in zip(columns, names, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def fewest_sequences(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> int:
    """A lower bound on the sequences that pieces of these lengths need.

    Each dual-feasible function reweighs lengths so that whatever fits one
    sequence still weighs at most one; the largest total is taken over two
    families of them.
    """
    size, count = np.unique(lengths, return_counts=True)
    best = -(-int(size @ count) // capacity)
    for small in range(1, capacity // 2 + 1):
        weight = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0))
        best = max(best, -(-int(weight @ count) // capacity))
    for k in range(1, 50):
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(weight @ count) // (capacity * k)))
    return best


def best_fit(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of every piece, and the free tokens of every sequence."""
    place, offset, free = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set where some sequence has exactly r tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = sequence, capacity - room
        room -= length
        free[sequence] = room
        if room:
            with_room[room].append(sequence)
            rooms |= 1 << room
    return place, offset, np.array(free, np.int64)


def pack_groups(pieces: DataFrame, round_number: int) -> DataFrame:
    """Pack stored pieces in groups of about ``PIECES_PER_GROUP``; adds ``sequence_id``, ``offset``, ``free`` and ``gap``."""
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        place, offset, free = best_fit(lengths)
        first = (round_number << 56) + (table.column("group")[0].as_py() << 32)
        table = table.drop_columns("group").append_column("sequence_id", pa.array(first + place)).append_column("offset", pa.array(offset))
        return table.append_column("free", pa.array(free[place])).append_column("gap", pa.array(np.full(len(place), len(free) - fewest_sequences(lengths))))

    named = pieces.drop("sequence_id", "offset", "free", "gap")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema)
    dealt = named.withColumn("group", F.pmod(F.xxhash64("dealt", F.lit(round_number)), F.lit(groups)).cast("long"))
    packed = dealt.groupBy("group").applyInArrow(pack, f"{schema}, sequence_id long, offset long, free long, gap long")
    return stored(packed, "packed")


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, piece, length, ...)``; equal rows are packed each."""
    numbered = stored(pieces.withColumn("dealt", F.xxhash64("doc_id", "piece", F.monotonically_increasing_id())), "pieces")
    packed, done = pack_groups(numbered, 0), []
    for exchange in range(1, MOST_EXCHANGES + 1):
        roomy = (F.col("gap") > 0) & (F.col("free") >= ROOMY)
        loose = packed.where(roomy)
        before = loose.agg(F.count_distinct("sequence_id"), F.count_distinct(F.shiftright("sequence_id", 32))).first()
        if before[1] < 2:
            break
        again = pack_groups(loose, exchange)
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before[0]:
            break
        done.append(packed.where(~roomy))
        packed = again
    for settled in done:
        packed = packed.unionByName(settled)
    return packed.drop("dealt", "free", "gap")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their sequence and place in it."""
    return pack_pieces(cut_tokens(docs, tokenizer_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
