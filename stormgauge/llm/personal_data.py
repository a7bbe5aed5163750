"""Find personal data and credentials in whole texts.

E-mail addresses, IP addresses, card and phone numbers follow fixed formats and
are always reported.  Credentials and local phone numbers have no such format:
for each candidate, labelers that look at its form, at a list of names and at
its context vote yes, no or nothing.  Expectation-maximisation over the vote
counts of the whole corpus estimates how reliable each labeler is, and the
resulting probabilities train a logistic classifier of spans that decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.tables import stored
from stormgauge.sources.tables import read_table

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "local_phone")

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits are matched possessively from the start of their run, so long runs take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SECRET = re.compile(r"[=:][\x20]{0,3}[\"']?([A-Za-z0-9_+/.-]{8,}+)")
LOCAL_PHONE = re.compile(r"\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}(?![0-9])")

CREDENTIAL_NAMES = ("password", "passwd", "pwd", "token", "secret", "key", "credential", "auth")
PHONE_NAMES = ("tel", "phone", "call", "fax", "mobile", "ext")
LABELERS = 3
TRAITS = 6
CONTEXT = 24

SPAN = "struct<start:int,rank:int,stop:int,code:int>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from each ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything that follows one of the fixed formats."""
    spans = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return spans


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """``(start, kind, end, code)`` of possible further spans outside those taken.

    The code holds the labelers' votes (0 nothing, 1 no, 2 yes) and then traits of the span, as digits.
    """
    for kind, pattern, names in ((4, SECRET, CREDENTIAL_NAMES), (5, LOCAL_PHONE, PHONE_NAMES)):
        for m in pattern.finditer(text):
            start, end = m.span(1) if kind == 4 else m.span()
            if any(a < end and start < b for a, _, b in taken):
                continue
            value, before = text[start:end], text[max(0, m.start() - CONTEXT) : m.start()].lower()
            digit, letter = any(c.isdigit() for c in value), any(c.isalpha() for c in value)
            named = any(n in before for n in names)
            if kind == 4:
                votes = (2 if digit and letter and len(value) >= 12 else 1 if not digit else 0, 2 if named else 1, 2 if text[m.start()] == "=" else 1 if text[m.start() + 1 : m.start() + 2] == " " else 0)
            else:
                votes = (2 if value[1] not in "01" else 0, 2 if named else 0, 1 if before.rstrip()[-1:].isdigit() else 0)
            traits = (kind == 5, digit, letter, len(value) >= 12, len(value) >= 32, named)
            code = 0
            for digit_value in (*votes, *map(int, traits)):
                code = code * 3 + digit_value
            yield start, kind, end, code


def scan(docs: DataFrame) -> DataFrame:
    """Per document ``(doc_id, spans)`` with fixed spans (code -1) and candidates."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                fixed = fixed_spans(text)
                spans = [(a, k, b, -1) for a, k, b in fixed] + list(candidates(text, fixed))
                found.append([{"start": a, "rank": k, "stop": b, "code": c} for a, k, b, c in spans])
            kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rank", "stop", "code")]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<{SPAN}>")


def vote_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks a true span, by expectation-maximisation.

    Labelers are taken as independent given the truth; their shares of each
    answer among true and among false spans are estimated, beginning from the
    majority of votes.
    """
    true = np.clip(0.5 + 0.4 * (np.sum(votes == 2, axis=1) - np.sum(votes == 1, axis=1)) / votes.shape[1], 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log((counts @ true + 1) / (counts @ (1 - true) + 1))
        log_odds = np.full(len(votes), log_odds)
        for column in votes.T:
            share = np.array([[counts[column == v] @ weight[column == v] + 1 for v in range(3)] for weight in (true, 1 - true)])
            share /= share.sum(axis=1, keepdims=True)
            log_odds += np.log(share[0] / share[1])[column]
        true = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return true


def accepted_codes(codes: np.ndarray, counts: np.ndarray) -> list[int]:
    """Codes of the candidates that the trained classifier takes for personal data."""
    if not len(codes):
        return []
    digits = codes[:, None] // 3 ** np.arange(LABELERS + TRAITS - 1, -1, -1) % 3
    accepted = []
    for local in (0, 1):
        mine = digits[:, LABELERS] == local
        if not mine.any():
            continue
        votes, traits, weight = digits[mine, :LABELERS], digits[mine, LABELERS + 1 :], counts[mine].astype(float)
        target = vote_probabilities(votes, weight)
        inputs, share = np.column_stack((np.ones(len(traits)), traits)), weight / weight.sum()
        slopes = np.zeros(inputs.shape[1])
        for _ in range(2000):
            slopes -= 2.0 * (inputs.T @ (share * (1 / (1 + np.exp(-inputs @ slopes)) - target)) + 1e-4 * slopes)
        accepted += codes[mine][inputs @ slopes > 0].tolist()
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document ``(doc_id, text)`` the counts of each fixed format and all spans.

    Spans are written ``kind:start:end`` in code points, in order of start and
    kind.  Null is the empty text; other columns are ignored.
    """
    found = stored(scan(docs), "spans")
    # One row for each pattern of votes and traits, however large the corpus.
    patterns = found.select(F.explode("spans.code").alias("code")).where("code >= 0").groupBy("code").count().toPandas()
    accepted = accepted_codes(patterns["code"].to_numpy(np.int64), patterns["count"].to_numpy())
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ",")

    def count_of(kind):
        return F.size(F.filter("spans", lambda s: (s["code"] < 0) & (s["rank"] == kind))).cast("long").alias(f"n_{KINDS[kind]}")

    fixed = F.filter("spans", lambda s: s["code"] < 0)
    kept = F.filter("spans", lambda s: (s["code"] < 0) | s["code"].isin(accepted))
    return found.select("doc_id", *map(count_of, range(4)), F.sha2(written(fixed), 256).alias("base_sha256"), written(kept).alias("spans"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
