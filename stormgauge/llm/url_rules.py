"""Judge page addresses by many wildcard rules at once with a bit-parallel automaton.

All patterns are laid side by side as bits of a few 64-bit words (Shift-And).
One step per character moves every pattern of every address of an Arrow batch:
a bit moves on where its pattern accepts the character and stays where the
pattern has a wildcard.

In a pattern ``*`` stands for any characters but ``/``, ``**`` for any
characters and ``?`` for one character but ``/``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgauge.llm.exact_copies import lower_ascii
from stormgauge.llm.words import text_bytes
from stormgauge.sources.tables import read_table


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and the paths that begin as the address does."""

    verdict: str
    address: str


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)

#: Addresses that no rule names: pages of these kinds hold no prose and are blocked, all others allowed.
JUNK_PAGES = (
    "**/login**",
    "**/signup**",
    "**/cart/**",
    "**/checkout/**",
    "**/search/**",
    "**/wp-admin/**",
    "**/feed/**",
    "**.css",
    "**.js",
    "**.jpg",
    "**.png",
    "**.zip",
    "**.exe",
)


class WildcardAutomaton:
    """Patterns packed into 64-bit words; bit ``k`` of a pattern means that ``k`` of its characters are matched."""

    def __init__(self, patterns: list[str]) -> None:
        parts = [re.findall(rb"\*\*|[\s\S]", p.encode()) for p in patterns]
        states = sum(sum(p not in (b"*", b"**") for p in ps) + 1 for ps in parts)
        words = -(-max(states, 1) // 64)
        self.begin = np.zeros(words, np.uint64)
        self.step, self.stay = np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        self.final: list[tuple[int, np.uint64]] = []
        other, bit = np.arange(256) != ord("/"), 0
        for ps in parts:
            self.begin[bit // 64] |= np.uint64(1 << bit % 64)
            for part in ps:
                if part in (b"*", b"**"):
                    self.stay[other if part == b"*" else slice(None), bit // 64] |= np.uint64(1 << bit % 64)
                else:
                    bit += 1
                    self.step[other if part == b"?" else part[0], bit // 64] |= np.uint64(1 << bit % 64)
            self.final.append((bit // 64, np.uint64(bit % 64)))
            bit += 1

    def matches(self, texts: pa.Array) -> np.ndarray:
        """A boolean row per text: which patterns match it from end to end."""
        data, offsets = text_bytes(texts)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        begins, shorter = offsets[:-1][order], -lengths[order]
        state = np.tile(self.begin, (len(order), 1))
        for k in range(int(lengths.max(initial=0))):
            live = int(np.searchsorted(shorter, -k))
            now, seen = state[:live], data[begins[:live] + k]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[seen] | now & self.stay[seen]
        found = np.empty((len(order), len(self.final)), bool)
        for p, (word, bit) in enumerate(self.final):
            found[order, p] = state[:, word] >> bit & np.uint64(1)
        return found


def judge_addresses(pages: DataFrame, rules: tuple[Rule, ...] = RULES, junk: tuple[str, ...] = JUNK_PAGES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page ``(page_id, url)``.

    The longest rule that fits wins, the first of equally long ones; where none
    fits, ``rule`` is null and junk patterns decide.  A null address, or one
    without ``://``, has an empty host and path and is allowed.  Other columns
    are ignored and repeated rows are judged each.
    """
    ranked = sorted(rules, key=lambda r: -len(r.address))
    # A rule fits the host itself or any subdomain of it.
    patterns = [f"{head}{r.address}**" for r in ranked for head in ("", "*.")] + list(junk)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton(patterns)
        names = pa.array([*(r.address for r in ranked), None], pa.string())
        verdicts = pa.array([*(r.verdict for r in ranked), "allow", "block"])
        for batch in batches:
            found = automaton.matches(batch.column("address"))
            fits = found[:, : 2 * len(ranked)].reshape(len(found), len(ranked), 2).any(axis=2)
            none = ~fits.any(axis=1)
            rule = np.where(none, len(ranked), fits.argmax(axis=1) if len(ranked) else 0)
            verdict = rule + (none & found[:, 2 * len(ranked) :].any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("host"), batch.column("path"), names.take(pa.array(rule)), verdicts.take(pa.array(verdict))],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    at = F.instr("url", "://")
    rest = F.when(at > 0, F.substr("url", at + 3)).otherwise("")
    parts = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        lower_ascii(F.regexp_extract("rest", "^[^/?#]*", 0)).alias("host"),
        F.regexp_extract("rest", "^[^/?#]*([^?#]*)", 1).alias("path"),
    )
    return parts.withColumn("address", F.concat("host", "path")).mapInArrow(judge, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(read_table(spark, data_dir, "pages"))
