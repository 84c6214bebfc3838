import random
import re

import numpy as np
import pytest

from salesmart.llm import fm_index, suffixes
from salesmart.llm.repeats import BYTES, WORDS, drop_repeats, found_in
from tests.llm.texts import frame, prose


def expected(rows, by_words):
    texts = {key: re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode()) if by_words else (text or "").encode() for key, text in rows}
    first, out = {}, {}
    for key in sorted(texts):
        units, gone = texts[key], [False] * len(texts[key])
        for i in range(len(units) - 49):
            if first.setdefault(tuple(units[i:i + 50]), key) < key:
                gone[i:i + 50] = [True] * 50
        kept = [unit for unit, lost in zip(units, gone) if not lost]
        spans = sum(lost and not (i and gone[i - 1]) for i, lost in enumerate(gone))
        out[key] = (len(units), sum(gone), spans, b" ".join(kept) if by_words else bytes(kept))
    return out


def corpus():
    draw, passage = random.Random(2), prose(70, 80)
    rows = [(1, None), (2, ""), (3, "é" * 49), (4, "é" * 60), (5, prose(5, 6000)), (6, "x " * 70), (7, "x " * 90)]
    for i in range(60):
        own = prose(i, draw.randrange(0, 120))
        words = passage.split()
        words[draw.randrange(80)] = "changed"
        middle = draw.choice([passage, " ".join(words), passage[i:], ""])
        rows.append((10 + i, f"{own}\n{middle} {prose(i % 7, 60)}"))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("kind", [BYTES, WORDS], ids=["bytes", "words"])
@pytest.mark.parametrize("hot", [5000, 5], ids=["shards", "hot"])
def test_removed_runs_match_a_plain_search(spark, kind, hot):
    rows = corpus()
    out = drop_repeats(frame(spark, rows), kind, block_bytes=20_000, hot_segments=hot).collect()
    assert {row.doc_id: (row.n_units, row.n_removed, row.n_spans, bytes(row.kept)) for row in out} == expected(rows, kind.by_words)


def test_repeated_rows_null_keys_and_no_rows(spark):
    text = prose(1, 80)
    out = drop_repeats(frame(spark, [(None, text), (3, text), (3, text)]), WORDS).collect()
    assert sorted((row.doc_id or 0, row.n_removed) for row in out) == [(0, 0), (3, 80), (3, 80)]
    assert drop_repeats(frame(spark, []), BYTES).count() == 0


@pytest.mark.parametrize("alphabet", [1, 2, 5, 1000])
def test_suffixes_are_in_order(alphabet):
    draw = np.random.default_rng(alphabet)
    for n in [*range(1, 30), 400]:
        symbols = draw.integers(1, alphabet + 1, n)
        assert suffixes.suffix_order(symbols).tolist() == sorted(range(n), key=lambda i: symbols[i:].tolist())


@pytest.mark.parametrize("alphabet", [1, 3, 255, 1 << 16])
@pytest.mark.parametrize("length", [1, 7, 50])
def test_equal_runs_get_their_first_document(alphabet, length):
    draw = np.random.default_rng(length)
    symbols = np.tile(draw.integers(1, alphabet + 1, 90), 3)
    symbols[100] = alphabet
    starts, documents = np.arange(len(symbols) - length + 1), draw.permutation(len(symbols) - length + 1)
    first = {}
    for start, document in zip(starts, documents):
        run = tuple(symbols[start:start + length])
        first[run] = min(document, first.get(run, document))
    found = suffixes.first_documents(symbols, starts, documents, length)
    assert found.tolist() == [first[tuple(symbols[start:start + length])] for start in starts]


def test_hashes_are_found_among_others():
    hashes = np.array([3, 1 << 43, (1 << 64) - 1], dtype=np.uint64)
    keys = np.array([4, (1 << 64) - 1, 3, 3, (1 << 43) + 1], dtype=np.uint64)
    at, place = found_in(keys, hashes)
    assert at.tolist() == [1, 2, 3] and place.tolist() == [2, 0, 0]


def test_index_counts_every_pattern():
    draw = np.random.default_rng(5)
    symbols = draw.integers(1, 4, 500)
    starts = np.arange(494)
    low, high = fm_index.FMIndex(symbols).find(symbols, starts, 6)
    grams = [tuple(symbols[i:i + 6]) for i in starts]
    assert (high - low).tolist() == [grams.count(gram) for gram in grams]
