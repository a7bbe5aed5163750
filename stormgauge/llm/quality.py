"""Score texts for quality by how well they compress after good and after poor texts.

A zstandard dictionary is trained on pieces of good labelled texts and one on
pieces of poor ones.  Every piece of a text is compressed with both, so a text
of any length is judged as a whole.  The difference of the two sizes, set
against the sizes themselves, tells which texts it resembles; a logistic curve
fitted to labelled texts that neither dictionary has seen turns it into the
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored
from stormgauge.llm.words import text_bytes
from stormgauge.sources.tables import read_table

#: Most labelled texts of each label that are used for fitting; every fourth of them calibrates the score.
FIT_TEXTS = 4000
#: Most pieces of each label that its dictionary is trained on.
FIT_PIECES = 8000
PIECE_BYTES = 2048
DICTIONARY_BYTES = 1 << 16
LEVEL = 3
FOLDS = 3
HELD_OUT_FOLD = 1


@dataclass
class CompressionClassifier:
    """Dictionaries of poor and of good texts, and the weights that turn compressed sizes into a logit."""

    poor: bytes
    good: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)
    bias: float = 0.0


def build_dictionary(pieces: list[bytes]) -> bytes:
    """A dictionary of what the pieces share; too few pieces to train one are put together as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:DICTIONARY_BYTES]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor that begins with ``dictionary`` and adds no marks of its own to the sizes."""
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if known:
        known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def compressed_sizes(model: CompressionClassifier, text: str = "text") -> Column:
    """Struct ``(as_poor, as_good, plain)``: a whole text's bytes compressed with either dictionary, and as it is.

    Null counts as an empty text, whose sizes are 0.
    """

    @F.arrow_udf("as_poor long, as_good long, plain long")
    def sizes(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        compressors = compressor(model.poor), compressor(model.good)
        found = np.zeros((3, len(texts)), np.int64)
        found[2] = np.diff(offsets)
        for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for at in range(start, end, PIECE_BYTES):
                piece = data[at : min(at + PIECE_BYTES, end)]
                for k, one in enumerate(compressors):
                    found[k, i] += len(one.compress(piece))
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["as_poor", "as_good", "plain"])

    return sizes(F.col(text))


def traits(sizes: str) -> list[Column]:
    """The difference of the compressed sizes for each compressed and for each plain byte, and how well the text compresses."""
    poor, good, plain = (F.col(f"{sizes}.{name}") for name in ("as_poor", "as_good", "plain"))
    some = F.greatest(plain, F.lit(1))
    return [(poor - good) / F.greatest(poor, good, F.lit(1)), (poor - good) / some, good / some]


def fit_logistic(values: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Weights and bias of a weighted logistic regression, by Newton's method with a slight pull to zero."""
    mean, spread = values.mean(axis=0), values.std(axis=0) + 1e-9
    rows = np.column_stack(((values - mean) / spread, np.ones(len(values))))
    found, pull = np.zeros(rows.shape[1]), np.array([1.0] * values.shape[1] + [1e-6])
    for _ in range(30):
        share = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        slope = rows.T @ (weight * (truth - share)) - pull * found
        found += np.linalg.solve((rows * (weight * share * (1 - share))[:, None]).T @ rows + np.diag(pull), slope)
    weights = found[:-1] / spread
    return tuple(weights.tolist()), float(found[-1] - weights @ mean)


def fold(doc_id: str) -> Column:
    """Remainder that deals documents to folds; ``HELD_OUT_FOLD`` is not learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def sampled_pieces(sample: DataFrame, quality: int) -> list[bytes]:
    """Up to ``FIT_PIECES`` pieces of the sample's texts of one label, picked by a hash of their bytes."""
    text = F.col("text").cast("binary")
    places = F.sequence(F.lit(0), F.floor((F.octet_length("text") - 1) / PIECE_BYTES).cast("int"))
    cut = F.transform(places, lambda k: text.substr(k * PIECE_BYTES + 1, F.lit(PIECE_BYTES)))
    pieces = sample.where((F.col("quality") == quality) & (F.octet_length("text") > 0)).select(F.explode(cut).alias("piece"))
    return pieces.orderBy(F.xxhash64("piece"), "piece").limit(FIT_PIECES).toArrow().column("piece").to_pylist()


def fit(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Learn from documents ``(doc_id, text)`` labelled by ``(doc_id, quality)`` outside the held-out fold.

    At most ``FIT_TEXTS`` texts of each label are used, picked by a hash of
    their identifiers; labels other than 0 and 1 are ignored.  Where a label is
    missing, every text gets the share of the other.
    """
    known = labels.where(F.col("quality").isin(0, 1) & (fold("doc_id") != HELD_OUT_FOLD)).select("doc_id", "quality")
    rows = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_TEXTS) for q in (0, 1)]
    # At most 2 * FIT_TEXTS identifiers are broadcast.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id"), "labelled_texts")
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0
    model = CompressionClassifier(*(build_dictionary(sampled_pieces(sample.where(~calibrates), q)) for q in (0, 1)))
    sized = sample.where(calibrates).select("quality", compressed_sizes(model).alias("sizes"))
    seen = np.array([tuple(r) for r in sized.select("quality", *traits("sizes")).collect()], float).reshape(-1, 4)
    truth = seen[:, 0]
    if 0 < truth.sum() < len(truth):
        # Each label weighs as much as it is frequent, however many of its texts were picked.
        weight = np.where(truth == 1, rows[1] / truth.sum(), rows[0] / (1 - truth).sum()) * len(truth) / (rows[0] + rows[1])
        model.weights, model.bias = fit_logistic(seen[:, 1:], truth, weight)
    else:
        model.bias = float(np.log((rows.get(1, 0) + 1) / (rows.get(0, 0) + 1)))
    return model


def with_scores(docs: DataFrame, model: CompressionClassifier, name: str = "score") -> DataFrame:
    """Add the probability that the whole ``text`` is good; null is scored as an empty text, which has only the general odds."""
    sized = docs.select(F.struct("*").alias("row"), compressed_sizes(model).alias("sizes"))
    logit = sum((F.lit(w) * t for w, t in zip(model.weights, traits("sizes"), strict=True)), F.lit(model.bias))
    return sized.select("row.*", (1 / (1 + F.exp(-logit))).alias(name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, verdict and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold("doc_id") == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
