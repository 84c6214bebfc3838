import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm import tries
from tests.llm.texts import frame

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations):
    """Nodes by walking every start of every conversation; conversations are {id: [(role, text)]}."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    below = {start: [node for node in members if node[:len(start)] == start] for start in members}
    children = {start: sum(len(node) == len(start) + 1 for node in below[start]) for start in members}
    own = {start: (len(ids) - 1) * len(start[-1][1].encode()) if start else 0 for start, ids in members.items()}
    ending = {start: ",".join(str(conv) for conv in ids if len(conversations[conv]) == len(start)) for start, ids in members.items()}
    return sorted(
        (ids[0], len(start), members[start[:-1]][0] if start else None, len(ids), children[start],
         sum(not children[node] for node in below[start]), sum(own[node] for node in below[start]),
         hashlib.sha256(ending[start].encode()).hexdigest())
        for start, ids in members.items())


@pytest.mark.parametrize("shard_turns, shard_paths", [(1 << 16, 16), (40, 4), (5, 4)])
def test_nodes_match_all_starts(spark, monkeypatch, shard_turns, shard_paths):
    monkeypatch.setattr(tries, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tries, "SHARD_PATHS", shard_paths)
    monkeypatch.setattr(tries, "ID_BITS", 3)
    draw = random.Random(8)
    # Invented chat turns.
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("Hi", "Grüße", "", "a:b")]
    conversations = {i: [draw.choice(turns[:3 + depth]) for depth in range(draw.randrange(6))] for i in range(-40, 160)}
    conversations |= {200 + i: [turns[0], turns[1], turns[2]] for i in range(60)}
    conversations |= {300 + i: [turns[i % 2]] * 50 for i in range(3)}
    rows = [(conv, at if at else None, role or None, text or None, "kept out")
            for conv, given in conversations.items() for at, (role, text) in enumerate(given)]
    rows.append((None, 0, "user", "Hi", ""))
    draw.shuffle(rows)
    every = frame(spark, [(conv,) for conv in conversations], "conv_id long")
    out = tries.prefix_nodes(frame(spark, rows, COLUMNS), every)
    assert sorted(map(tuple, out.collect()), key=lambda r: (r[0], r[1])) == expected(conversations)


def test_no_conversations_and_no_turns(spark):
    assert tries.prefix_nodes(frame(spark, [], COLUMNS)).count() == 0
    out = tries.prefix_nodes(frame(spark, [], COLUMNS), frame(spark, [(7,)], "conv_id long")).collect()
    assert [tuple(row) for row in out] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]


def test_paths_are_found_in_the_arrays():
    draw = random.Random(2)
    paths = sorted({tuple(draw.randrange(30) for _ in range(draw.randrange(5))) for _ in range(900)})
    trie = tries.DoubleArray([list(path) for path in paths])
    slots = {slot: path[:at] for path in paths for at, slot in enumerate(trie.walk(list(path)))}
    starts = {path[:at] for path in paths for at in range(len(path) + 1)}
    assert sorted(slots.values()) == sorted(starts) and len(trie.order) == len(starts)
    with pytest.raises((KeyError, IndexError)):
        trie.walk([31])
