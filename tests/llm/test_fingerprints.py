import hashlib
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.fingerprints import edited_fingerprints, fingerprint, likeness, with_next_key
from tests.llm.texts import frame, prose


def test_likeness_follows_edits_and_order(spark):
    text = prose(1, 400)
    words = text.split()
    rows = [
        (0, text, text), (1, text, " ".join(words[:380] + prose(2, 20).split())), (2, text, " ".join(words[:200] + prose(3, 200).split())),
        (3, text, " ".join(words[i] for start in range(0, 400, 4) for i in (start + 2, start + 3, start, start + 1))),
        (4, text, prose(9, 400, [word + "q" for word in words[:60]])), (5, None, ""), (6, "", "a"), (7, "文字文字", "文字文字"),
        (8, "a " * 30_000, "a " * 30_000), (9, "a a a a", "a a"),
    ]
    df = frame(spark, rows, "doc_id long, a string, b string")
    out = {r.doc_id: r for r in df.select("doc_id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
           .withColumn("near", likeness(F.col("a"), F.col("b"))).collect()}
    near = {key: row.near for key, row in out.items()}
    assert near[0] == near[5] == near[7] == near[8] == 1
    assert near[0] > near[1] > near[2] > near[4] == 0 and near[3] < near[1]
    assert near[6] == 0 and near[9] < 1
    assert all(0 < len(row.a) <= 64 for row in out.values())


@pytest.mark.parametrize("first, letters", [(0x0E01, 46), (0x3041, 80), (0x30A1, 80), (0x4E00, 900), (0x1780, 34)])
def test_scripts_without_spaces(spark, first, letters):
    """Texts are random characters of one script."""
    draw = random.Random(first)
    text, other, patch = ("".join(chr(first + draw.randrange(letters)) for _ in range(size)) for size in (2000, 2000, 100))
    near = frame(spark, [(1, text, text[:900] + patch + text[1000:]), (2, text, other)], "doc_id long, a string, b string").select(
        "doc_id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect()
    near = dict(map(tuple, near))
    assert near[1] > 0.8 and near[2] < 0.3


def test_edited_texts_and_their_columns(spark, tmp_path):
    """The text, its length and its hash, restated in Python; equal texts keep equal fingerprints."""
    texts = {3: "one two three four five six", 5: None, 8: "é文x", 13: prose(4, 90), 21: prose(4, 90), 34: "ab"}
    frame(spark, list(texts.items())).write.parquet(str(tmp_path / "documents.parquet"))
    out = {row.doc_id: row for row in edited_fingerprints(spark, str(tmp_path)).collect()}
    keys = list(texts)
    assert sorted(out) == keys
    for key, following in zip(keys, [*keys[1:], keys[0]]):
        text, head = texts[key] or "", texts[following] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + head[:cut]
        assert out[key].n_chars == len(text)
        assert out[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= out[key].near_edited <= 1 and (out[key].near_edited == 1 or edited != text)
    assert out[13].fingerprint == out[21].fingerprint and out[13].near_next == 1


def test_every_key_finds_its_successor(spark, monkeypatch):
    monkeypatch.setattr("salesmart.llm.fingerprints.ROWS_PER_RANGE", 7)
    keys = sorted({(i * i * 37) % 1009 - 300 for i in range(90)})
    out = with_next_key(frame(spark, [(key, "x") for key in keys]), "doc_id").collect()
    assert sorted((row.doc_id, row.next_key) for row in out) == list(zip(keys, [*keys[1:], keys[0]]))
    assert [row.next_key for row in with_next_key(frame(spark, [(5, "x")]), "doc_id").collect()] == [5]
    assert with_next_key(frame(spark, []), "doc_id").count() == 0
