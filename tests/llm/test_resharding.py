"""Transfers against the least that must move, and the shards written."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.llm.resharding import cheapest_transfers, reshard, stored_bytes, with_file_shard


def test_transfers_fit_and_move_the_least():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.randint(0, 50) for _ in range(rng.randint(1, 6))]
        shards = rng.randint(1, 6)
        capacities = [sum(sizes) // shards + 1 + rng.randint(0, 9) for _ in range(shards)]
        flow = cheapest_transfers(sizes, capacities)
        for old, size in enumerate(sizes):
            assert sum(n for (a, _), n in flow.items() if a == old) == size
        for new, capacity in enumerate(capacities):
            assert sum(n for (_, b), n in flow.items() if b == new) <= capacity
        moved = sum(n for (a, b), n in flow.items() if a != b)
        assert moved == sum(max(0, s - (capacities[n] if n < shards else 0)) for n, s in enumerate(sizes))
    with pytest.raises(ValueError):
        cheapest_transfers([5], [4])


def test_every_row_lands_once_in_even_shards(spark):
    rng = random.Random(4)
    rows = [(n, "same text" if n % 3 == 0 else "x" * rng.randint(0, 300), n % 2, n) for n in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old_shard int, slot long")
    placed = reshard(docs, 4).withColumn("size", stored_bytes(F.col("text"))).collect()
    assert Counter((r["doc_id"], r["text"]) for r in placed) == Counter((r[0], r[1]) for r in rows)
    size, slots = Counter(), defaultdict(list)
    for r in placed:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_that_already_fit_stay(spark):
    docs = spark.createDataFrame([(n, "equal", n % 4) for n in range(400)], "doc_id long, text string, old_shard int")
    assert all(r["shard"] == r["doc_id"] % 4 for r in reshard(docs, 4).collect())


def test_odd_rows_and_files(spark, scratch):
    rows = [(1, None), (2, ""), (None, "no id"), (None, None), (3, "twice"), (3, "twice"), (3, "other")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/docs")
    docs = with_file_shard(spark.read.parquet(f"{scratch}/docs"))
    placed = reshard(docs, 2).collect()
    assert Counter((r["doc_id"], r["text"]) for r in placed) == Counter(rows)
    for shard in (0, 1):
        own = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert reshard(docs.limit(0), 2).collect() == []


def test_files_of_one_name_in_different_folders(spark, scratch):
    rows = spark.range(90).selectExpr("id AS doc_id", "concat('text ', id) AS text", "id % 3 AS part", "'mine' AS file")
    rows.coalesce(1).write.partitionBy("part").parquet(f"{scratch}/docs")
    docs = with_file_shard(spark.read.parquet(f"{scratch}/docs"))
    assert docs.count() == 90 and docs.where("file = 'mine'").count() == 90
    assert docs.select("part", "old_shard").distinct().count() == 3
