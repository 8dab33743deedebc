"""Conversation repair against a shortest-path search over all edits. All conversations are made up."""

import collections
import hashlib
import heapq
import itertools
import random

from leadlytics.llm import repair
from leadlytics.llm.queries import conversation_repairs

TURNS = "conv_id long, turn int, role string, text string, part string, place int, fault int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, edits and repaired turns of one conversation; rows are (must go, cut off, role, text)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, out
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in set(legal) & set("ua"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, role, (*out, (NAMES[role], ""))))
        if i < len(rows):
            must_go, cut, name, text = rows[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if not must_go:
                if name and name[0] in legal:
                    heapq.heappush(heap, (cost + 5 * cut, audit + "K", i + 1, name[0], (*out, (name, text))))
                for role in set(legal) & set("ua"):
                    heapq.heappush(heap, (cost + 5 * cut + 1, audit + "R", i + 1, role, (*out, (NAMES[role], text))))


def plain_version(rows):
    conversations = collections.defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append((turn[0], turn[1] or "", turn[2] or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, said, marked = collections.Counter(), set(), []
        for _, role, text in turns:
            bare = text.rstrip(" \t\n\x0b\f\r")
            fault = "blank" if not bare else "duplicate" if (role, text) in said else "truncated" if bare[-1] not in ".!?" else None
            said.add((role, text))
            faults[fault] += 1
            marked.append((fault in ("blank", "duplicate"), fault == "truncated", role, text))
        numbers = [t[0] for t in turns if t[0] is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        cost, audit, out = cheapest(marked)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest


def test_repairs_are_the_cheapest(spark):
    """Random roles and texts, nulls, turns with equal numbers, and a conversation that spans several parts."""
    draw = random.Random(6)
    texts = ["Yes.", "No!", "cut of", "", " \n", None, "Why?", "One. two"]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    rows = [(c, draw.choice([t, t, t, t + 3, None]), draw.choice(roles), draw.choice(texts + [f"Text {t}."] * 8))
            for c in range(120) for t in range(draw.randint(1, 14))]
    rows += [(None, 1, "user", "No id."), (-1, 0, "user", "Long. " * 100_000), (-1, 1, "assistant", "Indeed.")]
    rows += [(500, t, "user" if t % 2 or t % 97 == 0 else "assistant", draw.choice(["Again.", f"Turn {t}.", f"Turn {t}.", f"turn {t}"])) for t in range(-20, 1300)]
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], TURNS)
    found = {row["conv_id"]: tuple(row) for row in conversation_repairs(table, table).collect()}
    assert found == {row[0]: row for row in plain_version(rows)}


def test_conversations_without_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi.", "", 0, 0)], TURNS)
    nothing = hashlib.sha256(b"").hexdigest()
    assert [tuple(r) for r in conversation_repairs(table.where("false"), table).collect()] == [(1, 0, 0, 0, 0, 0, 0, "", nothing)]
    assert conversation_repairs(table.where("false"), table.where("false")).count() == 0


def test_bands_lose_no_alignment():
    """Every short sequence of turns, aligned with the tightest limit and with a wide one."""
    for turns in map("".join, itertools.product("suaUd", repeat=4)):
        for target in ("", "ua", "sua", "uaua", "suaua"):
            wide = repair.align(turns, target, 100)
            if wide:
                assert repair.align(turns, target, wide[0]) == wide and repair.align(turns, target, wide[0] - 1) is None
