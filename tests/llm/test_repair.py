import hashlib
import heapq
import itertools
import random
import re

import pytest

from salesmart.llm import repair
from tests.llm.texts import frame

COLUMNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest(turns):
    """Dijkstra over (cost, edits); turns are (role initial, must go, truncated)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, roles = heapq.heappop(heap)
        if at == len(turns) and state in ("", "a"):
            return cost, edits, roles
        if (at, state) in done:
            continue
        done.add((at, state))
        expected = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 2, edits + "I", at, expected, (*roles, expected)))
        if at < len(turns):
            initial, must_go, cut = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, roles))
            if not must_go:
                heapq.heappush(heap, (cost + 2 + cut, edits + "R", at + 1, expected, (*roles, expected)))
                if initial == expected or initial == "s" and state == "":
                    heapq.heappush(heap, (cost + cut, edits + "K", at + 1, initial, (*roles, "")))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or " ", hashlib.md5((r[3] or " ").encode()).digest()))
    turns, seen, counts, numbers = [], set(), [0, 0, 0], {r[1] for r in rows} - {None}
    for _, _, role, text in rows:
        role, text = role or (" " if role is None else role), " " if text is None else text
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = 0 if not solid else 1 if (role, text) in seen else 2 if solid[-1] not in ".!?" else 3
        if fault < 3:
            counts[fault] += 1
        seen.add((role, text))
        turns.append((role[:1], fault < 2, fault == 2, role, text))
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, edits, roles = cheapest([t[:3] for t in turns])
    left, named, lines = iter(turns), iter(roles), []
    for edit in edits:
        turn = next(left) if edit != "I" else None
        if edit != "D":
            short = next(named)
            role = turn[3] if edit == "K" else {"u": "user", "a": "assistant"}[short]
            lines.append(f"{role}:{turn[4] if turn else ''}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


# Invented chat turns.
TEXTS = ["Yes.", "No!", "Why?", "well", " ", None, "Fine. \n", "so", " ", "Done.", "It works!", "Try again."]
ROLES = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", None, ""]


@pytest.mark.parametrize("window", [3, 48])
def test_repairs_are_cheapest_and_first(spark, monkeypatch, window):
    draw, rows = random.Random(window), []
    for conv in range(120):
        for turn in range(draw.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv, draw.choice([turn, turn, turn, None, turn + 3]), draw.choice(ROLES), draw.choice(TEXTS)))
    rows += [(500, turn, "user" if draw.random() < 0.6 else "assistant", f"Line {turn}" + draw.choice("...,")) for turn in range(400)]
    monkeypatch.setattr(repair, "WINDOW", window)
    given = [(*row, "kept out") for row in rows] + [(None, 0, "user", "Hi.", ""), (None, 1, "assistant", "Hello.", "")]
    draw.shuffle(given)
    every = frame(spark, [(900,), (1,)], "conv_id long")
    out = {row.conv_id: tuple(row)[1:] for row in repair.repair_conversations(frame(spark, given, COLUMNS), every).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    assert out.pop(900) == (0, 0, 0, 0, 0, 0, "", nothing)
    assert out.pop(None)[5:7] == (0, "KK")
    assert out == {conv: expected(list(group)) for conv, group in itertools.groupby(rows, lambda r: r[0])}


def test_no_rows(spark):
    assert repair.repair_conversations(frame(spark, [], COLUMNS)).count() == 0
