from salesmart.llm.templates import find_benchmark_items
from tests.llm.texts import frame, prose

#: Questions made up for the test.
ITEMS = [
    (1, "On the farm near the old mill Tom sells 12 apples to Anna, and later Tom picks 30 kg more for the market."),
    (2, prose(77, 40)), (3, "too short"), (4, None),
]


def found(spark, rows):
    out = find_benchmark_items(frame(spark, rows), frame(spark, ITEMS, "item_id long, text string"))
    assert out.columns == ["doc_id", "item_id", "coverage", "changed_slots"]
    return {(row.doc_id, row.item_id): row.changed_slots for row in out.collect()}


def test_changed_numbers_names_and_units_are_found(spark):
    changed = ITEMS[0][1].replace("Tom", "Bill").replace("Anna", "Eve").replace("12", "1,250").replace("kg", "pounds")
    mixed = ITEMS[0][1].replace("Tom", "Bill", 1)
    rows = [
        (1, prose(1, 50) + ". " + ITEMS[0][1]), (2, changed), (3, mixed), (4, prose(2, 90)), (5, None), (6, ""),
        (7, ITEMS[1][1]), (7, ITEMS[1][1]), (8, " ".join(ITEMS[1][1].split()[:12])), (9, prose(4, 30_000) + "\n" + ITEMS[1][1]),
        (None, ITEMS[1][1]),
    ]
    hits = found(spark, rows)
    assert set(hits) - {(None, 2)} == {(1, 1), (2, 1), (7, 2), (9, 2)}
    assert hits[1, 1] == 0 and hits[2, 1] >= 4


def test_copies_in_capitals_or_lower_case_are_found(spark):
    item = "In der Nähe von Öhringen fährt Frau Weiß mit Änne über die große Brücke, und Jörg zählt 12 Boote am Ufer."
    rows = [(1, item.upper()), (2, item.lower()), (3, ITEMS[0][1].upper()), (4, ITEMS[0][1].lower())]
    out = find_benchmark_items(frame(spark, rows), frame(spark, [*ITEMS, (5, item)], "item_id long, text string"))
    assert {tuple(row) for row in out.collect()} == {(1, 5, 1.0, 0), (2, 5, 1.0, 0), (3, 1, 1.0, 0), (4, 1, 1.0, 0)}


def test_words_put_in_or_left_out_do_not_hide_an_item(spark):
    question, long = ITEMS[0][1], ITEMS[1][1].split()
    rows = [
        (1, question.replace("Tom", "Mary Ann")), (2, question.replace("and later", "and then later")),
        (3, " ".join(long[:20] + ["really", "quite"] + long[20:])), (4, " ".join(long[:20] + long[21:])),
        (5, " ".join(long[:14]) + " " + prose(5, 300) + " " + " ".join(long[-14:])),
        (6, question.replace("Tom", "Bill", 1).replace("and later", "and then later")),
    ]
    assert set(found(spark, rows)) == {(1, 1), (2, 1), (3, 2), (4, 2)}


def test_items_without_windows_are_found_as_a_whole(spark):
    items = [(1, "What is 12 times 7?"), (2, "Add 1 2 3 4 5 6 7 8 9 now"), (3, "?"), (4, None), (5, ITEMS[1][1])]
    rows = [
        (1, prose(1, 30) + ". WHAT IS 12 times 7? " + prose(2, 30)), (2, "What is 12 times 8?"), (3, "add 1 2 3 4 5 6 7 8 9 now"),
        (4, "What is 12"), (5, "times 7"), (6, None), (7, ""), (8, "?"), (9, ITEMS[1][1]), (None, "What is 12 times 7?"),
    ]
    out = find_benchmark_items(frame(spark, rows), frame(spark, items, "item_id long, text string"))
    assert sorted(tuple(row) for row in out.collect()) == [(1, 1, 1.0, 0), (3, 2, 1.0, 0), (9, 5, 1.0, 0)]


def test_empty_tables_give_no_rows(spark):
    assert found(spark, []) == {}
    none = frame(spark, [], "item_id long, text string")
    assert find_benchmark_items(frame(spark, [(1, prose(1, 50))]), none).count() == 0
