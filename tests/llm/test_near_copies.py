import random
import re

from salesmart.llm.near_copies import near_copy_groups
from salesmart.operators.components import connected_components
from tests.llm.texts import frame, prose


def expected(rows):
    sets, group = {}, {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        group[key] = key
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def edited(text, edits, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "One  TWO"), (6, "one two three four five"), (7, prose(5, 30_000))]
    rows += [(100 + i, edited(prose(50, 150), i % 5, i)) for i in range(70)]
    rows += [(200 + i, edited(prose(i % 9, 20 + 9 * (i % 9)), i // 9, i)) for i in range(45)]
    rows += [(300 + i, "A line that many of them share word by word today\n" + prose(900 + i, 6)) for i in range(40)]
    random.Random(4).shuffle(rows)
    out = near_copy_groups(frame(spark, rows)).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in out} == expected(rows)


def test_repeated_rows_and_no_rows(spark):
    text = prose(1, 30)
    out = near_copy_groups(frame(spark, [(2, text), (2, text), (1, text)])).collect()
    assert [(row.doc_id, row.component_id) for row in sorted(out)] == [(1, 1), (2, 1), (2, 1)]
    assert near_copy_groups(frame(spark, [])).count() == 0


def test_long_chains_end_in_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 95), (95, 100), (7, 7)]
    random.Random(1).shuffle(edges)
    found = connected_components(frame(spark, edges, "a long, b long")).collect()
    assert {tuple(row) for row in found} == {(i, 0) for i in range(61)} | {(90, 90), (95, 90), (100, 90)}
    assert len(found) == 64
