"""Strings and accounts that few typing errors tell apart, against comparing all pairs."""

import itertools
import random

from salesmart.operators.similar import near_strings
from salesmart.plans.identities import match_customer_identities


def distance(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def mistyped(text, draw, errors):
    for _ in range(errors):
        at, kind = draw.randrange(len(text) + 1), draw.choice("dir")
        text = text[:at] + ("" if kind == "d" else draw.choice("abé\t")) + text[at + (kind != "i"):]
    return text


def test_near_strings_match_all_pairs(spark):
    draw = random.Random(5)
    words = {"", "a", "é", "ab", "abc", "\ta b"}
    for length in (3, 9, 38, 39, 40, 41, 42, 43, 120):
        first = "".join(draw.choice("abcdé") for _ in range(length))
        words |= {first} | {mistyped(first, draw, errors) for errors in (1, 1, 2, 2, 3, 4)}
    groups = [(draw.randrange(2), word) for word in sorted(words)]
    df = spark.createDataFrame(groups, "block int, word string")
    found = {(r.block, r.left, r.right): r.distance for r in near_strings(df, df, "word", ["block"]).collect()}
    assert found == {
        (i, a, b): distance(a, b) for (i, a), (j, b) in itertools.product(groups, groups) if i == j and distance(a, b) <= 2}


def test_identities_match_all_pairs(spark):
    """Accounts invented for the test."""
    draw = random.Random(6)
    names = ["Kaja Moreau", "kaja morea", "Kaja Moreaux", "Kaja M", "Ilse Brandt", "Ilse Brant", "Unknown", "Jo", "", "Joan"]
    rows = [(f"C{i:03}", draw.choice(names), draw.choice([None, "", "1", "2", "3", f"p{i}"]),
             draw.choice([None, "a@b.de", "c@d.de", f"e{i}@f.de"]), draw.choice(["VALID", "VALID", "INVALID"])) for i in range(60)]
    rows += [(f"H{i:03}", "Hotline Desk", "hot", None, "INVALID") for i in range(200)] + [(None, "Jo", "1", None, "INVALID")]
    group = {row[0]: row[0] for row in rows if row[0]}
    for a, b in itertools.combinations([row for row in rows if row[0]], 2):
        contact = a[2] is not None and a[2] == b[2] or a[3] is not None and a[3] == b[3] and a[4] == b[4] == "VALID"
        if contact and "Unknown" not in (a[1], b[1]) and distance(a[1].lower(), b[1].lower()) <= 2:
            low, high = sorted((group[a[0]], group[b[0]]))
            group = {key: low if value == high else value for key, value in group.items()}
    sizes = {key: list(group.values()).count(value) for key, value in group.items()}
    draw.shuffle(rows)
    out = match_customer_identities(spark.createDataFrame(
        rows, "customer_id string, customer_name string, phone string, email string, email_quality_flag string")).collect()
    assert {r.customer_id: (r.identity_id, r.account_count) for r in out} == {key: (group[key], sizes[key]) for key in group}
    assert len(out) == len(group)


def test_accounts_are_never_broadcast(spark):
    """Accounts invented for the test."""
    rows = [("C1", "Kaja Moreau", "1", None, "INVALID"), ("C2", "Kaja Morea", "1", None, "INVALID"), ("C3", "Jo", "2", None, "INVALID")]
    out = match_customer_identities(spark.createDataFrame(
        rows, "customer_id string, customer_name string, phone string, email string, email_quality_flag string"))
    assert {r.customer_id: r.identity_id for r in out.collect()} == {"C1": "C1", "C2": "C1", "C3": "C3"}
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
