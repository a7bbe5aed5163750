"""Score texts for toxicity with a small convolutional network written in NumPy.

A word's embedding is the sum of those of the word and of its beginnings, looked
up by hash, so inflected forms of a stem are alike.  Filters over one, two and
three neighbouring words run along the whole text, the largest answer of each filter
is kept, and a logistic unit weighs them.

All labelled texts are learnt from, whole and where Spark keeps them.  The
network begins with the words' log-odds over all of them.  In every pass each
part of the texts trains a copy of it, and what the copies changed is averaged.
Only the network itself, whose size is bounded, passes through the driver.

Every fourth labelled text is left for the thresholds, one for each language,
told by common words of the text itself.  The scores are shifted so that every
threshold lies at 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import remove_stored, shuffles_removed, stored, unmatched_left_out
from stormgauge.llm.words import hash_words, text_bytes, word_spans
from stormgauge.sources.tables import read_table

#: Labelled texts that one copy of the network is trained on in a pass.
TEXTS_PER_COPY = 4096
#: Word hashes are dealt to this many cells, which bounds the network's size.
CELL_BITS = 18
FEWEST_TEXTS = 5
PRIOR_TEXTS = 20
STEM_BYTES = (4, 5, 6, 7, 8)
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
#: Most and fewest passes over all texts; in between, texts are seen ``TEXTS_SEEN`` times together.
EPOCHS = 6
FEWEST_EPOCHS = 2
TEXTS_SEEN = 1 << 15
DROPPED = 0.4
RATE = 0.05
DECAY = 0.002
BATCH_TEXTS = 32
HOLD_OUT = 5
TEXTS_AT_ONCE = 500
POSITIONS_AT_ONCE = 1 << 15

#: The network's answers are counted in steps of ``1 / STEPS`` from ``-LARGEST`` to ``LARGEST``.
STEPS, LARGEST = 64, 32

#: Frequent words that tell the language of a text.
LANGUAGE_WORDS = {
    "en": "the of and in that it",
    "fr": "le les des et une dans",
    "de": "der die und das mit von",
    "es": "el los las una por con",
}

# Letters, digits and all characters beyond ASCII make words, so marks around a word do not hide it.
_IS_LETTER = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of the texts, which of them stands where, and each text's first word.

    A word is a row of 32-bit hashes: of itself and of its beginnings, 0 where it is shorter.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = word_spans(data, offsets, _IS_LETTER)
    whole, seen_at, which = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
    order = np.argsort(seen_at)
    starts, ends = starts[seen_at[order]], ends[seen_at[order]]
    words = np.zeros((len(whole), 1 + len(STEM_BYTES)), np.uint32)
    words[:, 0] = whole >> np.uint64(32)
    for k, size in enumerate(STEM_BYTES, 1):
        longer = ends - starts >= size
        # The size tells a beginning from an equal whole word.
        words[order[longer], k] = hash_words(data, starts[longer], starts[longer] + size) * np.uint64(2 * size + 1) >> np.uint64(32)
    return words, which, firsts


def lay_out(ids: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put blank words (0) after every text, so that no filter reaches the next;
    also each text's start and end.

    An empty text keeps one blank position, and every filter still fits behind it.
    """
    blanks, counts = max(WIDTHS) + 1, np.diff(firsts)
    padded = np.zeros((len(ids) + blanks * len(counts), *ids.shape[1:]), ids.dtype)
    padded[np.arange(len(ids)) + np.repeat(np.arange(len(counts)) * blanks, counts)] = ids
    starts = firsts[:-1] + np.arange(len(counts)) * blanks
    return padded, starts, starts + np.maximum(counts, 1)


@dataclass
class TextNetwork:
    """The network's numbers in rows of ``DIMENSIONS``, and beside them the sums of their squared steps.

    The first row belongs to any word whose cell is not in ``vocabulary`` and
    stays zero.  The embeddings of the vocabulary follow, then the filters, the
    weights and the bias.
    """

    vocabulary: np.ndarray
    rows: np.ndarray
    thresholds: np.ndarray | None = None

    @property
    def embeddings(self) -> np.ndarray:
        return self.rows[0, : len(self.vocabulary) + 1]

    @property
    def others(self) -> np.ndarray:
        return self.rows[0, len(self.vocabulary) + 1 :].ravel()

    @property
    def filters(self) -> np.ndarray:
        """One matrix from embedding to filters for each place of each width."""
        return self.others[: sum(WIDTHS) * DIMENSIONS * FILTERS].reshape(sum(WIDTHS), DIMENSIONS, FILTERS)

    @property
    def weights(self) -> np.ndarray:
        return self.others[self.filters.size :][: len(WIDTHS) * FILTERS]

    @property
    def bias(self) -> float:
        return self.others[self.filters.size + self.weights.size]

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.zeros(1 << CELL_BITS, np.int32)
        rows[self.vocabulary] = np.arange(1, len(self.vocabulary) + 1)
        return rows[cells_of(hashes)]

    def word_answers(self, ids: np.ndarray) -> np.ndarray:
        """What each word adds to every filter at each place of the filter, after a first row for blank words."""
        vectors = np.vstack((np.zeros((1, DIMENSIONS)), self.embeddings[ids].sum(axis=1)))
        return (vectors @ np.hstack(list(self.filters))).astype(np.float32)

    def answers(self, padded: np.ndarray, k: int) -> np.ndarray:
        """Every filter of width ``WIDTHS[k]`` at every position, from the words' answers."""
        size, first = len(padded) - WIDTHS[k] + 1, sum(WIDTHS[:k])
        return sum(padded[j : j + size, (first + j) * FILTERS : (first + j + 1) * FILTERS] for j in range(WIDTHS[k]))

    def logits(self, words: np.ndarray, which: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The network's answer to every text; the longest text needs no more memory for its filters than a short one."""
        answered = self.word_answers(self.look_up(words))
        padded, starts, ends = lay_out(which + 1, firsts)
        pooled = np.zeros((len(starts), len(WIDTHS), FILTERS), np.float32)
        for at in range(0, len(padded), POSITIONS_AT_ONCE):
            some = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + POSITIONS_AT_ONCE))
            if some.start == some.stop:
                continue
            part = answered[padded[at : at + POSITIONS_AT_ONCE + max(WIDTHS)]]
            bounds = np.clip(np.column_stack((starts[some], ends[some])) - at, 0, POSITIONS_AT_ONCE).ravel()
            for k in range(len(WIDTHS)):
                pooled[some, k] = np.maximum(pooled[some, k], np.maximum.reduceat(self.answers(part, k), bounds)[::2])
        return pooled.reshape(len(starts), -1) @ self.weights + self.bias

    def scores(self, words: np.ndarray, which: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, with the threshold of each text's language at 0.5."""
        logits = self.logits(words, which, firsts) - self.thresholds[languages(words, which, firsts)]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def cells_of(hashes: np.ndarray) -> np.ndarray:
    """The cells of 32-bit hashes; cell 0 stands for no word."""
    return hashes >> np.uint32(32 - CELL_BITS)


@cache
def language_words() -> list[np.ndarray]:
    return [text_words(pa.array([names]))[0][:, 0] for names in LANGUAGE_WORDS.values()]


def languages(words: np.ndarray, which: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Index in ``LANGUAGE_WORDS`` of each text's most frequent language, and their number where none is told."""
    totals = np.zeros((len(firsts) - 1, len(LANGUAGE_WORDS) + 1))
    totals[:, -1] = 0.5
    for k, known in enumerate(language_words()):
        seen = np.concatenate(([0], np.cumsum(np.isin(words[:, 0], known)[which])))
        totals[:, k] = seen[firsts[1:]] - seen[firsts[:-1]]
    return totals.argmax(axis=1)


def count_words(words: np.ndarray, which: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each cell the texts that are not toxic and those that are; cell 0 counts all texts."""
    counts, cells = np.zeros((1 << CELL_BITS, 2), np.int64), cells_of(words)
    for a, b, label in zip(firsts[:-1], firsts[1:], toxic, strict=True):
        # An index that stands twice here still counts once.
        counts[np.append(cells[np.unique(which[a:b])], 0), label] += 1
    return counts


def begin(counts: np.ndarray, seed: int = 5) -> TextNetwork:
    """The network before training, from the word counts of all texts.

    An embedding begins with the word's log-odds of standing in a toxic text,
    drawn to zero for rare words.  Words of fewer than ``FEWEST_TEXTS`` texts
    are left out, so that single texts are not learnt by heart.
    """
    rng = np.random.default_rng(seed)
    share = (counts[0, 1] + 1) / (counts[0].sum() + 2)
    vocabulary = 1 + np.flatnonzero(counts[1:].sum(axis=1) >= FEWEST_TEXTS)
    clean, in_toxic = counts[vocabulary].T
    odds = np.log((in_toxic + PRIOR_TEXTS * share) / (clean + PRIOR_TEXTS * (1 - share))) - np.log(share / (1 - share))
    embeddings = np.vstack((np.zeros(DIMENSIONS), rng.normal(0, 0.05, (len(vocabulary), DIMENSIONS))))
    embeddings[1:, 0] += odds
    others = rng.normal(0, 0.3, ((sum(WIDTHS) * DIMENSIONS + len(WIDTHS)) * FILTERS))
    bias = np.zeros(DIMENSIONS)
    bias[0] = np.log(share / (1 - share))
    values = np.vstack((embeddings, np.concatenate((others, bias)).reshape(-1, DIMENSIONS)))
    return TextNetwork(vocabulary, np.stack((values, np.full_like(values, 1e-3))))


def strongest(net: TextNetwork, answered: np.ndarray, padded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every filter's largest answer in each text and the position where it begins."""
    largest = np.full((len(starts), len(WIDTHS) * FILTERS), -np.inf)
    spots = np.zeros(largest.shape, np.int64)
    for text, (start, end) in enumerate(zip(starts, ends, strict=True)):
        for at in range(start, end, POSITIONS_AT_ONCE):
            size = min(end - at, POSITIONS_AT_ONCE)
            part = answered[padded[at : at + size + max(WIDTHS)]]
            answers = np.hstack([net.answers(part, k)[:size] for k in range(len(WIDTHS))])
            best = answers.argmax(axis=0)
            value = answers[best, np.arange(len(best))]
            better = value > largest[text]
            largest[text, better], spots[text, better] = value[better], at + best[better]
    return largest, spots


def learn(net: TextNetwork, words: np.ndarray, which: np.ndarray, firsts: np.ndarray, toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Train the network on all the texts once, some at a time, by AdaGrad.

    Entries dropped at random keep the network from leaning on single words.
    """
    ids, truth, places = net.look_up(words), np.asarray(toxic, float), np.arange(len(WIDTHS) * FILTERS)
    for at in range(0, len(truth), BATCH_TEXTS):
        bounds, label = firsts[at : at + BATCH_TEXTS + 1], truth[at : at + BATCH_TEXTS]
        here, order = np.unique(which[bounds[0] : bounds[-1]], return_inverse=True)
        units = ids[here]
        units[rng.random(units.shape) < DROPPED] = 0
        padded, starts, ends = lay_out(order + 1, bounds - bounds[0])
        largest, spots = strongest(net, net.word_answers(units), padded, starts, ends)
        active = np.maximum(largest, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ net.weights + net.bias, -30, 30))) - label) / len(label)
        back = error[:, None] * net.weights * (active > 0)

        units = np.vstack((np.zeros((1, units.shape[1]), units.dtype), units))
        filters, met, word_steps = net.filters, [], []
        filter_steps = DECAY * filters
        for k, width in enumerate(WIDTHS):
            mine = places[k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                place = sum(WIDTHS[:k]) + j
                met.append(units[padded[spots[:, mine] + j]].reshape(-1, units.shape[1]))
                vectors = net.embeddings[met[-1]].sum(axis=1).reshape(len(label), FILTERS, DIMENSIONS)
                filter_steps[place] += np.einsum("bfd,bf->df", vectors, back[:, mine])
                word_steps.append((back[:, mine, None] * filters[place].T).reshape(-1, DIMENSIONS))
        rows, row_of = np.unique(np.concatenate(met), return_inverse=True)
        steps = np.zeros((len(rows), DIMENSIONS))
        np.add.at(steps, row_of.reshape(-1, units.shape[1]), np.concatenate(word_steps)[:, None])
        steps[rows == 0] = 0
        others = np.concatenate((filter_steps.ravel(), active.T @ error + DECAY * net.weights, [error.sum()], np.zeros(DIMENSIONS - 1)))
        rows = np.concatenate((rows, np.arange(len(net.embeddings), net.rows.shape[1])))
        steps = np.vstack((steps, others.reshape(-1, DIMENSIONS)))
        net.rows[1, rows] += steps * steps
        net.rows[0, rows] -= RATE * steps / np.sqrt(net.rows[1, rows])


def count_answers(net: TextNetwork, words: np.ndarray, which: np.ndarray, firsts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Texts by language and step of the network's answer, one column for each label."""
    step = np.clip(np.floor((net.logits(words, which, firsts) + LARGEST) * STEPS), 0, 2 * LARGEST * STEPS - 1).astype(int)
    counts = np.zeros((len(LANGUAGE_WORDS) + 1, 2 * LARGEST * STEPS, 2), np.int64)
    np.add.at(counts, (languages(words, which, firsts), step, np.asarray(toxic, int)), 1)
    return counts.reshape(-1, 2)


def place_thresholds(net: TextNetwork, counts: np.ndarray) -> None:
    """Per language, the answer that misjudges the fewest texts; too few labelled ones take the threshold of all."""
    counts = counts.reshape(len(LANGUAGE_WORDS) + 1, -1, 2)

    def threshold(mine: np.ndarray) -> float:
        clean, toxic = mine.T
        wrong = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(clean[::-1])[::-1], [0]))
        least = np.flatnonzero(wrong == wrong.min())
        return float(least[len(least) // 2] / STEPS - LARGEST)

    everything = counts.sum(axis=0)
    overall = threshold(everything) if everything.sum(axis=0).min() > 0 else 0.0
    enough = counts[:-1].sum(axis=1).min(axis=1) >= 30
    net.thresholds = np.array([threshold(mine) if told else overall for mine, told in zip(counts, [*enough, False], strict=True)])


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts given by the hashes of their words, in the form of ``text_words``."""
    words = np.concatenate(texts)
    return words, np.arange(len(words)), np.concatenate(([0], np.cumsum([len(t) for t in texts])))


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 5) -> TextNetwork:
    """Fit the network on the word hashes of a few labelled texts in memory."""
    words, rng = joined(texts), np.random.default_rng(seed)
    net = begin(count_words(*words, toxic), seed)
    for _ in range(EPOCHS):
        learn(net, *words, toxic, rng)
    return net


def set_thresholds(net: TextNetwork, texts: list[np.ndarray], toxic: np.ndarray) -> None:
    """Place the thresholds by a few labelled texts in memory."""
    place_thresholds(net, count_answers(net, *joined(texts), toxic))


def fold(doc_id: str):
    """Remainder that deals documents to folds; fold 0 is held out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT


def labelled_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The words of the batches' texts as ``text_words`` gives them, and their labels, some texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            yield *text_words(part.column("text")), part.column("toxic").to_numpy()


def counted(texts: DataFrame, count: Callable[..., np.ndarray], rows: int) -> np.ndarray:
    """The sum over all labelled texts of what ``count`` tells of some: ``rows`` rows of one number for each label."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, 2), np.int64)
        for some in labelled_texts(batches):
            total += count(*some)
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (at, *total[at].T)], ["row", "clean", "toxic"])

    told = texts.mapInArrow(tally, "row long, clean long, toxic long").groupBy("row").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    total = np.zeros((rows, 2), np.int64)
    total[told.column(0).to_numpy()] = np.column_stack([told.column(k).to_numpy() for k in (1, 2)])
    return total


def pass_over(texts: DataFrame, net: TextNetwork, seed: int) -> None:
    """Train copies of the network on the parts of the texts; each row becomes the average of the copies that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast(net)
    names = [f"v{k}" for k in range(2 * DIMENSIONS)]

    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, rng = TextNetwork(shared.value.vocabulary, shared.value.rows.copy()), np.random.default_rng(seed)
        for some in labelled_texts(batches):
            learn(mine, *some, rng)
        at = np.flatnonzero((mine.rows != shared.value.rows).any(axis=(0, 2)))
        values = np.hstack(list(mine.rows[:, at]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (at, *values.T)], ["row", *names])

    trained = texts.mapInArrow(improve, ", ".join(["row long", *(f"{n} double" for n in names)]))
    told = trained.groupBy("row").agg(*(F.avg(n) for n in names)).toArrow()
    values = np.column_stack([told.column(k + 1).to_numpy() for k in range(len(names))])
    net.rows[:, told.column(0).to_numpy()] = np.stack(np.hsplit(values, 2))
    shared.destroy()


def fit(docs: DataFrame, labels: DataFrame) -> TextNetwork:
    """Train on all documents ``(doc_id, text)`` labelled by ``(doc_id, toxic)`` outside the held-out fold.

    Every fourth of them, by a hash of its identifier, sets the thresholds; the
    others train the network.  Null labels are ignored.  Without labels every
    text scores 0.5.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (fold("doc_id") != 0)).select("doc_id", F.col("toxic").cast("long").alias("toxic"))
    order, found = F.xxhash64("doc_id"), known.count()
    copies = -(-found // TEXTS_PER_COPY) or 1
    # The exchange by identifier mixes the texts, in whatever order they come.
    with unmatched_left_out(docs.sparkSession, found):
        mixed = docs.select("doc_id", "text").join(known, "doc_id").sortWithinPartitions(order, "doc_id")
        texts = stored(mixed.select("toxic", "text", (F.pmod(F.shiftright(order, 32), F.lit(4)) == 3).alias("last")), "labelled")
    learnt, last = (texts.where(part).select("toxic", "text").coalesce(copies) for part in ("not last", "last"))
    with shuffles_removed(docs.sparkSession):
        counts = counted(learnt, count_words, 1 << CELL_BITS)
        net = begin(counts)
        for seed in range(max(FEWEST_EPOCHS, min(EPOCHS, TEXTS_SEEN // max(1, counts[0].sum())))):
            pass_over(learnt, net, seed)
        place_thresholds(net, counted(last, lambda *some: count_answers(net, *some), (len(LANGUAGE_WORDS) + 1) * 2 * LARGEST * STEPS))
    remove_stored(texts)
    return net


def with_scores(docs: DataFrame, net: TextNetwork, name: str = "score") -> DataFrame:
    """Add the toxicity score of the whole ``text`` to documents; null is scored as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(*text_words(texts.slice(at, TEXTS_AT_ONCE))) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(name, score("text"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns; the network learns from the labelled ones among them."""
    marked = with_scores(docs.select(F.struct("*").alias("row"), "text"), fit(docs, labels))
    return marked.where("score < 0.5").select("row.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, verdict and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
