"""Mend the order of roles in conversations with the cheapest edits.

A sound conversation may open with a system message and then alternates
between user and assistant, ending with the assistant.  Messages can be kept,
given the other role, deleted, or inserted without text.  A depth-first
branch-and-bound search finds the cheapest edits and proves that none are
cheaper.

Messages are read in order from sorted partitions.  The search sees one
letter and two marks for each message; the texts pass by a second time, when
the edits are known, so a conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: Initials of the roles that may follow a role; "" stands for the beginning.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: The one role that an edit can put after a role.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

AUDIT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

_ROWS_AT_ONCE = 5000


class Message(NamedTuple):
    """What the search knows of a message: its role's initial, whether it has to go, and whether it ends too early."""

    initial: str
    must_go: bool = False
    truncated: bool = False


def may_follow(first: str, second: str) -> bool:
    return first != "" and second in FOLLOWERS.get(first, "")


def least_costs(messages: list[Message]) -> list[int]:
    """For every suffix of the messages a cost that no edits of it can undercut, once a message stands before it.

    Messages that must go are deleted, truncated ones cost something either
    way, and roles other than user and assistant need an edit.  So do two
    neighbours of the same role, of either or between them; pairs without a
    common message are counted.
    """
    bounds, after = [0], None
    for message in reversed(messages):
        cost = bounds[-1]
        if message.must_go:
            cost += DELETE_COST
        else:
            cost += TRUNCATED_COST * message.truncated
            edited_anyway = message.initial not in ROLES or message.initial == after
            cost += min(INSERT_COST, REROLE_COST) * edited_anyway
            after = None if edited_anyway else message.initial
        bounds.append(cost)
    return bounds[::-1]


def one_repair(messages: list[Message]) -> int:
    """The cost of a fair repair made in one pass, from which the search starts."""
    cost, last = 0, ""
    left = [m for m in messages if not m.must_go]
    for message, after in zip(left, [*left[1:], None], strict=False):
        cost += TRUNCATED_COST * message.truncated
        if message.initial in FOLLOWERS[last]:
            last = message.initial
        elif message.initial not in ROLES and after and after.initial in FOLLOWERS[last]:
            cost += DELETE_COST - TRUNCATED_COST * message.truncated
        elif message.initial not in ROLES or (after and after.initial == message.initial):
            cost, last = cost + REROLE_COST, NEXT[last]
        else:
            cost, last = cost + INSERT_COST, message.initial
    while last not in ENDS:
        cost, last = cost + INSERT_COST, NEXT[last]
    return cost + DELETE_COST * (len(messages) - len(left))


def cheapest_edits(messages: list[Message]) -> tuple[int, str]:
    """Cost and initials, in order, of the cheapest edits; of equally cheap ones the first in ASCII order.

    A node of the search is a number of messages dealt with and the last role
    put out.  Edits are tried in ASCII order, so of two prefixes of one cost
    that lead to the same node the first is the better one; each node keeps
    the cost at which it was last entered and refuses prefixes that are no
    cheaper.  A prefix is also given up when its cost and the bound of the
    remaining messages reach the cost of the best repair so far.
    """
    bounds, entered = least_costs(messages), {}
    best, found = one_repair(messages) + 1, None
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, edits = stack.pop()
        # A system message may still open the conversation as it is.
        if cost + bounds[at] - (0 if last else REROLE_COST) >= best or cost >= entered.get((at, last), best):
            continue
        entered[at, last] = cost
        if at == len(messages) and last in ENDS:
            best, found = cost, edits
            continue
        # The last one pushed is tried first.
        if at < len(messages) and not messages[at].must_go:
            kept = cost + TRUNCATED_COST * messages[at].truncated
            stack.append((at + 1, NEXT[last], kept + REROLE_COST, (edits, REROLE)))
            if messages[at].initial in FOLLOWERS[last]:
                stack.append((at + 1, messages[at].initial, kept, (edits, KEEP)))
        stack.append((at, NEXT[last], cost + INSERT_COST, (edits, INSERT)))
        if at < len(messages):
            stack.append((at + 1, last, cost + DELETE_COST, (edits, DELETE)))
    audit = []
    while found:
        found, edit = found
        audit.append(edit)
    return best, "".join(reversed(audit))


def edited(audit: str, messages: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Roles and texts after the edits."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(messages)
        if edit == DELETE:
            continue
        role = role if edit == KEEP else ROLES[NEXT[last]]
        last = role[0]
        yield role, text


def judge(conv_id: int | None, rows: Iterator[dict]) -> dict:
    """Count the faults of one conversation's messages, given in order, and find its edits."""
    messages, seen = [], set()
    gaps = blank = duplicate = truncated = illegal = 0
    turn = None
    for row in rows:
        repeated = row["digest"] in seen
        seen.add(row["digest"])
        message = Message(row["initial"], row["blank"] or repeated, not (row["blank"] or repeated or row["closed"]))
        blank += row["blank"]
        duplicate += repeated and not row["blank"]
        truncated += message.truncated
        illegal += bool(messages) and not may_follow(messages[-1].initial, message.initial)
        if row["turn"] is not None:
            gaps += turn is not None and max(0, row["turn"] - turn - 1)
            turn = row["turn"]
        messages.append(message)
    cost, audit = cheapest_edits(messages)
    return {"conv_id": conv_id, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost, "audit": audit}


def digest_repaired(rows: Iterator[dict]) -> dict:
    """Add the digest of the repaired text to a conversation's edits, which come first in ``rows``, its messages after them."""
    found, whole, mark = next(rows)["found"], hashlib.sha256(), ""
    for role, text in edited(found["audit"], ((r["role"], r["text"]) for r in rows)):
        whole.update(f"{mark}{role}:{text}".encode())
        mark = "\n"
    return found | {"repaired_sha256": whole.hexdigest()}


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """Every conversation of a sorted partition with its rows."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"])


def in_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    """Rows of text and 64-bit numbers as Arrow batches."""
    while some := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in some[0]]))


def by_conversation(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Whole conversations in one partition each, their rows next to each other in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def mend_conversations(messages: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``(conv_id, turn, role, text)``: faults, cheapest edits and digest of the repaired text.

    Messages are taken by turn, nulls first, those of one turn by role and
    text.  A null role or text counts as one space, a null ``conv_id`` as a
    conversation of its own.  A message is ``blank`` without any character but
    white space, else ``duplicate`` if the conversation had its role and text
    before, else ``truncated`` if it does not end with one of ``.!?``.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other.  ``repaired_sha256`` is of the lines ``role:text``.
    Other columns are ignored.
    """
    text_columns = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    filled = messages.select(*(F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")), *text_columns)
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    known = by_conversation(filled, order).select(
        "conv_id",
        "turn",
        F.left(F.concat("role", F.lit(" ")), F.lit(1)).alias("initial"),
        F.md5(F.concat_ws(":", F.char_length("role"), "role", "text").cast("binary")).alias("digest"),
        (end == "").alias("blank"),
        end.isin(*".!?").alias("closed"),
    )
    audits = known.mapInArrow(lambda batches: in_batches(judge(*c) for c in conversations(batches)), AUDIT_SCHEMA)
    # The edits of a conversation go before its messages.
    found = audits.select("conv_id", F.struct("*").alias("found"))
    told = by_conversation(found.unionByName(filled, allowMissingColumns=True), [F.col("found").isNull(), *order])
    return told.mapInArrow(lambda batches: in_batches(digest_repaired(rows) for _, rows in conversations(batches)), f"{AUDIT_SCHEMA}, repaired_sha256 string")
