"""Moving a sharded corpus to new shard capacities while moving as few bytes as possible.

Each old shard is split by hash into blocks, and only the blocks' sizes reach
the driver: their number is fixed, not their size. A minimum-cost flow from old
shard sizes to new capacities says how many bytes stay and how many go where.
Blocks are then dealt out to match, and only shards that change are written.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.common import shared_folder

TOTAL_BLOCKS = 1 << 15


def stored_bytes(text: Column) -> Column:
    """A text's UTF-8 bytes (none for null) and one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def cheapest_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to go from each old shard to each new one, moving the fewest in all.

    A minimum-cost flow by successive cheapest paths. Staying in the shard of the
    same number is free and every moved byte costs one, so paths that stay come
    first, and any shard over its capacity reaches any other with room directly.
    """
    if sum(sizes) > sum(capacities):
        raise ValueError("the new shards are too small for the corpus")
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}

    def send(old: int, new: int) -> None:
        if amount := min(left[old], room[new]):
            flow[old, new] = flow.get((old, new), 0) + amount
            left[old] -= amount
            room[new] -= amount

    for shard in range(min(len(sizes), len(capacities))):
        send(shard, shard)
    new = 0
    for old in range(len(sizes)):
        while left[old]:
            send(old, new)
            new += not room[new]
    return flow


@dataclass
class Placement:
    """Where each block goes: rows of old shard, block, new shard, and its first slot there."""

    blocks: list[tuple[int, int, int, int]]
    changed: list[int]


def place_blocks(blocks: list[tuple[int, int, int, int]], capacities: list[int]) -> Placement:
    """Deal out blocks, given as (old shard, block, bytes, rows), along the cheapest transfers.

    Large blocks go first, each to the transfer with the most bytes still to
    fill, so shards miss their capacity by less than a small block.
    """
    of_shard = defaultdict(list)
    for old, block, size, rows in blocks:
        of_shard[old].append((size, block, rows))
    sizes = [sum(b[0] for b in of_shard[old]) for old in range(max(of_shard, default=-1) + 1)]
    wanted = defaultdict(dict)
    for (old, new), amount in cheapest_transfers(sizes, capacities).items():
        wanted[old][new] = amount
    placed, next_slot, changed = [], defaultdict(int), set()
    for old, own in sorted(of_shard.items()):
        for size, block, rows in sorted(own, reverse=True):
            new = max(wanted[old], key=lambda shard: (wanted[old][shard], shard == old))
            wanted[old][new] -= size
            placed.append((old, block, new, next_slot[new]))
            next_slot[new] += rows
            changed |= {old, new} if old != new else set()
    return Placement(placed, sorted(changed))


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs``, now in ``old_shard`` (numbered from 0), in ``shards`` shards of near equal bytes.

    Returns the columns of ``docs`` without ``old_shard``, with ``shard`` and
    ``slot``, a gapless number from 0 in each shard. Shards that nothing enters
    or leaves are read where they are; the others are written anew to the
    shared folder and read back. Equal texts are spread like any others. Rows
    are told apart by ``doc_id``; rows that share one get slots by text. Columns
    called ``shard``, ``slot`` or ``block`` are replaced.
    """
    docs = docs.drop("shard", "slot", "block")
    olds = (docs.agg(F.max("old_shard")).first()[0] or 0) + 1
    per_shard = max(1, TOTAL_BLOCKS // olds)
    blocked = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(per_shard)).cast("int"))
    sizes = blocked.groupBy("old_shard", "block").agg(F.sum(stored_bytes(F.col("text"))), F.count("*"))
    blocks = [tuple(row) for row in sizes.collect()]
    total = sum(b[2] for b in blocks)
    placement = place_blocks(blocks, [total // shards + (n < total % shards) for n in range(shards)])

    ddl = "old_shard int, block int, shard int, first_slot long"
    goes = F.broadcast(docs.sparkSession.createDataFrame(placement.blocks, ddl))
    within = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text")
    numbered = blocked.withColumn("slot", F.row_number().over(within) - 1).join(goes, ["old_shard", "block"])
    placed = numbered.withColumn("slot", F.col("first_slot") + F.col("slot")).drop("old_shard", "block", "first_slot")
    path, changes = shared_folder(docs.sparkSession, "shards"), F.col("shard").isin(placement.changed)
    placed.where(changes).write.partitionBy("shard").parquet(path)
    moved = docs.sparkSession.read.schema(placed.schema).parquet(path)
    return moved.unionByName(placed.where(~changes)) if len(placement.changed) < shards else moved


def with_file_shard(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with the number of each row's file by full path as ``old_shard``."""
    path = F.input_file_name()
    names = sorted(r[0] for r in docs.select(path).distinct().collect())  # one for each file
    number = docs.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "_file string, _number int")
    numbered = docs.withColumn("_file", path).join(F.broadcast(number), "_file")
    return numbered.withColumn("old_shard", F.col("_number")).drop("_file", "_number")
