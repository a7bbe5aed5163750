"""The repair of conversations against a plain dynamic programme over made-up chat turns."""

from __future__ import annotations

import hashlib
import random
import re

from stormgauge.llm.conversations import Message, cheapest_edits, least_costs, mend_conversations

SOUND = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_edits(messages: list[Message]) -> tuple[int, str]:
    """The least (cost, audit) of all prefixes that lead to each last role, message by message."""

    def with_inserts(reached):
        for _ in range(3):
            for last, (cost, audit) in list(reached.items()):
                after = "a" if last == "u" else "u"
                reached[after] = min(reached.get(after, (cost + 2, audit + "I")), (cost + 2, audit + "I"))
        return reached

    reached = with_inserts({"": (0, "")})
    for m in messages:
        now: dict[str, tuple[int, str]] = {}
        for last, (cost, audit) in reached.items():
            ways = [(last, cost + 3, "D")]
            if not m.must_go:
                ways.append(("a" if last == "u" else "u", cost + 2 + m.truncated, "R"))
                if m.initial in SOUND[last]:
                    ways.append((m.initial, cost + m.truncated, "K"))
            for role, price, letter in ways:
                now[role] = min(now.get(role, (price, audit + letter)), (price, audit + letter))
        reached = with_inserts(now)
    return min(v for last, v in reached.items() if last in ("", "a"))


def test_search_finds_the_cheapest_edits():
    rng = random.Random(1)
    for _ in range(4000):
        messages = [Message(rng.choice("suuaaa x"), rng.random() < 0.2, False) for _ in range(rng.randint(0, 9))]
        messages = [m._replace(truncated=not m.must_go and rng.random() < 0.3) for m in messages]
        want = plain_edits(messages)
        assert cheapest_edits(messages) == want
        assert least_costs(messages)[0] - 2 <= want[0]


def test_long_conversations_stay_cheap():
    rng = random.Random(2)
    for roles in ("ua", "uuua", "u", "sua"):
        messages = [Message(rng.choice(roles), rng.random() < 0.1) for _ in range(3000)]
        cost, audit = cheapest_edits(messages)
        assert cost == plain_edits(messages)[0] and len(audit.replace("I", "")) == 3000


def plain_repair(rows: list[tuple]) -> tuple:
    """The whole result of one conversation, from its definition."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    messages, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    for _, role, text in rows:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults[fault] += 1
        messages.append(Message((role + " ")[0], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(messages, messages[1:], strict=False))
    cost, audit = plain_edits(messages)
    lines, left, last = [], iter(rows), ""
    for edit in audit:
        role, text = next(left)[1:] if edit != "I" else ("", "")
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "user" else "user"
        last = role
        lines.append(f"{role}:{text}")
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_with_odd_rows(spark):
    rng, chats = random.Random(3), {}
    texts = ["Made up.", "Fine?\n", "no end", "", " \t", None, "é!", "long " * 40000 + "."]
    for conv_id in [None, *range(60)]:
        turns = [rng.choice([None, *range(12)]) for _ in range(rng.randint(1, 12))]
        chats[conv_id] = [(t, rng.choice(["user", "user", "assistant", "assistant", "system", "", None]), rng.choice(texts)) for t in turns]
    rows = [(c, *r, "extra") for c, chat in chats.items() for r in chat]
    rng.shuffle(rows)
    made_up = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, found string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in mend_conversations(made_up).collect()}
    assert got == {c: plain_repair(chat) for c, chat in chats.items()}
    assert mend_conversations(made_up.limit(0)).count() == 0
