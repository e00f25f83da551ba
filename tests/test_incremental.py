"""Tables kept as a snapshot and later changes, and stored sets of ids."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from langpulse.operators.idsets import id_sets, merged_sets, num_members
from langpulse.operators.versions import IncrementalTable


@pytest.mark.parametrize("version", [None, "at"])
def test_incremental_table_keeps_the_newest_row_of_each_key(spark, out, version):
    table = lambda: IncrementalTable(spark, f"{out}/t", "k string, at int, v int", ["k"], version, merge_every=3)
    assert table().read().count() == 0
    expected = {}
    for number in range(8):
        rows = [(k, (number * 5 + i) % 7, number) for i, k in enumerate(["a", None, f"k{number}", f"k{number // 2}x"])]
        for k, at, v in rows:
            if version is None or k not in expected or at > expected[k][0]:
                expected[k] = (at, v)
        batch = spark.createDataFrame(rows, "k string, at int, v int")
        for _ in range(1 + number % 2):  # every other batch is replayed
            table().write(batch, number)
        assert {r.k: (r["at"], r.v) for r in table().read().collect()} == expected
    assert sorted(name for name in os.listdir(f"{out}/t") if name.startswith("v=")) == [f"v={n:020d}" for n in (0, 3, 6)]
    assert spark.read.parquet(f"{out}/t/changes/v={7:020d}").count() == 4


def test_a_batch_that_was_not_committed_is_not_read(spark, out):
    table = IncrementalTable(spark, f"{out}/t", "k int, v int", ["k"])
    for number in range(2):
        table.write(spark.createDataFrame([(1, number)], "k int, v int"), number)
    os.remove(f"{out}/t/changes/v={1:020d}/_SUCCESS")
    assert [tuple(r) for r in table.read().collect()] == [(1, 0)]


def test_stored_sets_count_like_distinct(spark):
    ids = [0, 1, 32767, 32768, 32769, -1, -32768, -40000, 2**40, None]
    rows = spark.createDataFrame([(g, i) for g in range(4) for i in ids[g:g + 6] * 2], "g int, id long")
    count = lambda sets, *keys: {tuple(r) for r in sets.groupBy(*keys).agg(num_members()).collect()}
    distinct = lambda df, *keys: {tuple(r) for r in df.groupBy(*keys).agg(F.count_distinct("id")).collect()}
    sets = id_sets(rows, ["g"], "id")
    assert count(sets, "g") == distinct(rows, "g")
    pairs = F.floor(F.col("g") / 2).alias("pair")
    assert count(merged_sets(sets.select(pairs, "bucket", "members"), ["pair"]), "pair") == distinct(rows.select(pairs, "id"), "pair")
