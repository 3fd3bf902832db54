"""A uniform shuffle of a table into shards of equal row counts."""

from __future__ import annotations

import math
from random import Random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.storage import stored
from tracklake.session import work_dir

BLOCK_ROWS = 50_000


def sharded(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Each row's place in a uniformly random order that is cut into ``shards``.

    Returns (row, shard, slot): ``row`` is a struct of all columns of ``rows``,
    whatever their names; ``slot`` counts from 0 without gaps in each shard.
    Row counts of shards differ by one at most.  Equal rows are placed apart.

    How many rows go from each partition of the input to each shard is drawn
    first, from the law that a uniform shuffle of all rows would follow.  Then
    every partition permutes its rows and deals them out by these counts, and
    every shard permutes what it gets, in blocks of bounded size.
    """
    folder = work_dir(rows.sparkSession, "shards")
    held = stored(
        rows.select(
            F.struct(*rows.columns).alias("row"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("at"),
        ),
        folder,
        "rows",
    )
    sizes = {r["part"]: r["n"] for r in held.groupBy("part").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    matrix = communication_matrix([sizes[part] for part in sorted(sizes)], shards, Random(seed))
    ends = rows.sparkSession.createDataFrame(list(zip(sorted(sizes), matrix, strict=True)), "part int, ends array<bigint>")

    place = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("at", F.lit(seed)), "at"))
    dealt = held.withColumn("place", place).join(ends, "part")
    dealt = dealt.select("row", "at", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"))
    blocks = total // shards // BLOCK_ROWS + 1
    key = F.xxhash64("at", F.lit(seed + 1))
    dealt = stored(dealt.withColumns({"key": key, "block": F.pmod(key, F.lit(blocks))}), folder, "dealt")

    counts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "at")) - 1
    return dealt.withColumn("inside", inside).join(starts, ["shard", "block"]).select(
        "row", "shard", (F.col("start") + F.col("inside")).alias("slot")
    )


def communication_matrix(sizes: list[int], shards: int, random: Random) -> list[list[int]]:
    """Running sums over the shards of how many rows each partition sends there."""
    total = sum(sizes)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    random.shuffle(room)
    matrix = []
    for size in sizes:
        left, open_rooms, sent = size, sum(room), 0
        row = []
        for shard, free in enumerate(room):
            taken = hypergeometric(free, open_rooms - free, left, random)
            open_rooms -= free
            room[shard] -= taken
            left -= taken
            sent += taken
            row.append(sent)
        matrix.append(row)
    return matrix


def hypergeometric(good: int, bad: int, drawn: int, random: Random) -> int:
    """How many of ``drawn`` rows, taken without replacement, are good.

    Walks outwards from the likeliest count, so it takes steps in proportion to
    the standard deviation, and populations of any size.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    up = down = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    above = below = math.exp(choose(good, up) + choose(bad, drawn - up) - choose(good + bad, drawn))
    rest = random.random() - above
    while rest > 0 and (up < high or down > low):
        if up < high:
            above *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            rest -= above
            if rest <= 0:
                return up
        if down > low:
            below *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            rest -= below
            if rest <= 0:
                return down
        if above == below == 0:
            break
    return min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
