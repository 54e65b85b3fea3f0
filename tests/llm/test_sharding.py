from collections import Counter

import pytest

from meterqa.llm import sharding
from meterqa.llm.jobs import place_documents

NAMES = [f"s{i}" for i in range(20)]


def test_slots_are_even_and_mostly_stay():
    full, less = sharding.slot_table(NAMES, 10_007), sharding.slot_table(NAMES[:-1], 10_007)
    sizes = Counter(full)
    assert len(sizes) == 20 and max(sizes.values()) - min(sizes.values()) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != 19)
    assert moved < 0.1 * 10_007


@pytest.mark.parametrize("names,size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_bad_tables_are_refused(names, size):
    with pytest.raises(ValueError):
        sharding.slot_table(names, size)


def test_odd_rows(spark, tmp_path):
    rows = [(1, "a", "x"), (1, "b", "x")] + [(None, str(i), "x") for i in range(200)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "id long, v string, shard string"), "id", NAMES)
    got = placed.collect()
    assert len(got) == 202
    assert len({r.shard for r in got if r.id == 1}) == 1
    assert len({r.shard for r in got if r.id is None}) > 10
    sharding.write_shards(placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("shard").count().count() == len({r.shard for r in got})


def test_every_document_has_a_shard(spark, sf001):
    placed = place_documents(spark, sf001)
    assert placed.count() == 1000 and placed.filter("shard is null").count() == 0
