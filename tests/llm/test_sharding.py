import numpy as np
import pytest

from salesmart.llm.sharding import assign_shards, lookup_table, write_shards
from tests.llm.texts import frame

NAMES = [f"s{i}" for i in range(20)]


def test_shares_differ_by_one_slot_and_few_slots_move():
    whole = lookup_table(NAMES, 10_007)
    assert np.ptp(np.bincount(whole)) <= 1
    rest = lookup_table(NAMES[:-1], 10_007)
    stays = whole != len(NAMES) - 1
    assert (whole[stays] != rest[stays]).mean() < 0.1


@pytest.mark.parametrize("shards, slots", [(NAMES, 10_000), (["a", "a"], 7), ([], 7), (NAMES, 7)])
def test_unfit_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        lookup_table(shards, slots)


def test_rows_keep_their_columns_and_equal_keys_meet(spark, tmp_path):
    df = frame(spark, [(i % 300, "x") for i in range(600)] + [(None, "y")] * 2, "doc_id long, shard string")
    placed = assign_shards(df, "doc_id", NAMES)
    rows = placed.collect()
    assert len(rows) == 602 and placed.columns == ["doc_id", "shard"]
    assert len({tuple(row) for row in rows}) == 301 and {row.shard for row in rows} == set(NAMES)
    assert assign_shards(df.limit(0), "doc_id", NAMES).count() == 0
    write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 602
