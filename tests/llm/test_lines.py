from collections import Counter

from salesmart.llm.lines import drop_repeated_lines, line_key
from tests.llm.texts import frame, prose

ROWS = [
    (1, "Menu\none\n\nmenu  "), (2, "\tMENU\ntwo\r\n"), (3, "menu"), (4, None), (5, ""), (6, "É\nMenu\né"), (7, "É"),
    (8, "two\n" + prose(3, 20_000)), (8, "menu"), (None, "two"), (None, "two"),
]


def expected(rows, least, keep_first=False):
    found = Counter(key for _, text in rows for key in {line_key(line) for line in (text or "").split("\n")} if key)
    first = {}
    for doc, text in rows:
        for key in {line_key(line) for line in (text or "").split("\n")}:
            if doc is not None and (key not in first or doc < first[key]):
                first[key] = doc
    out = []
    for doc, text in rows:
        lines, kept, seen = (text or "").split("\n"), [], set()
        for line in lines:
            key = line_key(line)
            if found[key] < least or (keep_first and first.get(key) == doc and key not in seen):
                kept.append(line)
                seen.add(key)
        out.append((doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_match_a_plain_count(spark):
    df = frame(spark, [(*row, 7) for row in ROWS], "doc_id long, text string, n_lines int").repartition(3)
    for options in ({}, {"keep_first": True}):
        out = drop_repeated_lines(df, min_documents=3, filter_bits=1 << 20, **options)
        assert out.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert sorted(map(tuple, out.collect()), key=str) == expected(ROWS, 3, **options)


def test_a_full_filter_changes_nothing(spark):
    out = drop_repeated_lines(frame(spark, ROWS), min_documents=3, filter_bits=64)
    assert sorted(map(tuple, out.collect()), key=str) == expected(ROWS, 3)
    assert drop_repeated_lines(frame(spark, [])).count() == 0
