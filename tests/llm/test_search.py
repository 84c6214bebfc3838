import math
import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm import search
from tests.llm.texts import frame

COLUMNS = "vec_id long, embedding array<double>, rank string"


def expected(rows, k=5):
    whole = [(key, [math.floor(256 * x) for x in vector]) for key, vector, _ in rows
             if key is not None and vector and all(x is not None and abs(x) * 256 < search.LARGEST for x in vector)]
    out = set()
    for key, vector in whole:
        if key % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), id) for id, other in whole
                            if id != key and len(other) == len(vector))
            out |= {(key, rank, id, -score) for rank, (score, id) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("spread", [0.3, 60_000.0])
def test_results_match_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(search, "FIRST_DEPTH", 3)
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, spread) for _ in range(6)], "x") for i in range(400)]
    rows += [(400 + i, rows[0][1], "copy") for i in range(200)]
    rows += [(700 + i, [float(draw.randrange(3)) for _ in range(6)], None) for i in range(60)]
    rows += [(800, None, ""), (805, [], ""), (810, [None] * 6, ""), (815, [math.nan] * 6, ""), (820, [math.inf] + [0.0] * 5, ""),
             (825, [0.0] * 6, ""), (830, [1.0, 2.0], ""), (835, [2.0, 1.0], ""), (840, [1e300] * 6, ""), (None, [9.0] * 6, ""), (845, [1.0], "")]
    draw.shuffle(rows)
    out = search.top_inner_products(frame(spark, rows, COLUMNS), F.col("vec_id") % 5 == 0)
    assert out.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(row) for row in out.collect()} == expected(rows)


def test_repeated_keys_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], ""), (0, [1.0, 0.0], ""), (1, [0.5, 0.0], ""), (1, [0.5, 0.0], "")]
    out = search.top_inner_products(frame(spark, rows, COLUMNS), F.col("vec_id") == 0, k=3).collect()
    assert sorted((row.rank, row.vec_id, row.score) for row in out) == [(1, 1, 32768), (2, 1, 32768), (3, 1, 32768)]
    assert search.top_inner_products(frame(spark, [], COLUMNS), F.col("vec_id") == 0).count() == 0


def test_few_vectors_are_scored_where_one_list_decides():
    import numpy as np

    vectors = np.zeros((1000, 4), dtype=np.int64)
    vectors[:, 0] = np.arange(1000)
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, query):
            scored.append(len(self))
            return np.asarray(self) @ query

    lists = search.SortedLists(np.arange(1000), vectors)
    lists.vectors = lists.vectors.view(Counted)
    scores, ids = lists.best(np.array([2, 0, 0, 0]), 999, 3)
    assert list(ids) == [998, 997, 996] and list(scores) == [1996, 1994, 1992] and sum(scored) <= search.FIRST_DEPTH
