"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The distance is a metric, but unrelated texts are all at distance 1 from each
other, so no pivot separates them.  Documents are therefore first laid out by
exact signatures (``set_signatures``): each signature is a region, a document
lies in every region where it could meet a partner, and most regions hold one
document only.  Inside the others the metric does the work:

1. Near copies share hundreds of regions with slightly different members.  Such
   regions are united, so that a pair is looked at a few times at most.
2. Each region takes a pivot.  Documents within the linking distance of it form
   its cell.  Cells that touch are merged, and pairs inside a merged cell are
   never looked at again, so a group of n near copies costs about n comparisons.
3. The regions that still hold several cells are divided again by new pivots.
4. What is left is joined across the cells of each region.

Two bounds spare comparisons without losing a pair.  Both are triangle
inequalities: the distances of two sets from the empty set (their sizes) and
the distance of their sketches bound the distance of the sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklake.llm.components import merged_labels
from tracklake.llm.set_signatures import signatures, sketch
from tracklake.llm.shingles import mixed, shingle_set
from tracklake.llm.storage import small, stored
from tracklake.session import work_dir

PIVOT_PASSES = 3
UNITING_PASSES = 3
_BATCH_SHINGLES = 200_000
_KEY = ["n_shingles", "set_a", "set_b"]
_SET = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint"


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns a
    row per document: ``doc_id``, ``n_shingles`` (distinct shingles of ``words``
    words) and ``component_id``, the smallest doc_id that links lead to, its own
    included.  A null or wordless text has no shingles and links with nothing.
    A row without doc_id links with nothing either and has no component.  Rows
    that repeat a doc_id are joined by it, whatever their texts.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be from 50 to 99")
    spark = docs.sparkSession
    folder = work_dir(spark, "similar")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    profiles = stored(texts.mapInArrow(_of_sets(words, _sketches), f"{_SET}, sketch array<tinyint>"), folder, "profiles")

    linkable = profiles.where("doc_id is not null and n_shingles > 0")
    members = linkable.groupBy(*_KEY).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copied = stored(members.where("first_id < last_id"), folder, "copied")
    copies = stored(
        linkable.select("doc_id", *_KEY).join(small(copied), _KEY).where("doc_id > first_id").distinct(), folder, "copies"
    )
    copies_of = small(copies.select("doc_id", *_KEY))
    distinct = linkable.join(copies_of, ["doc_id", *_KEY], "left_anti")

    # Near copies meet in hundreds of regions.  Those with the same members become one; should
    # other regions ever hash to the same value, their union is searched, so no pair is lost.
    # Signatures take far more room than all else, so they go from the texts into the shuffle unstored.
    region = Window.partitionBy("region")
    signed = texts.where("doc_id is not null").mapInArrow(_of_sets(words, _signatures(percent)), f"{_SET}, signatures array<bigint>")
    regions = (
        signed.join(copies_of, ["doc_id", *_KEY], "left_anti")
        .select(F.col("doc_id").alias("node"), F.explode("signatures").alias("region"))
        .withColumn("least", F.min("node").over(region))
        .withColumn("most", F.max("node").over(region))
        .where("least < most")
        .withColumn("members", F.bit_xor(F.xxhash64("node")).over(region))
        .select(F.xxhash64("least", "most", "members").alias("region"), "node")
        .distinct()
    )
    regions = stored(regions, folder, "regions")
    for step in range(1, UNITING_PASSES + 1):
        regions = stored(_united(regions, f"{folder}/united-{step}", step), folder, f"regions-{step}")
    traits = distinct.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch")
    regions = stored(regions.join(traits, "node").withColumn("cell", F.col("node")), folder, "cells-0")

    links = copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))
    for step in range(1, PIVOT_PASSES + 2):
        found = _across(regions, percent) if step > PIVOT_PASSES else _to_pivots(regions, percent, step)
        pairs = stored(found.distinct(), folder, f"pairs-{step}")
        close = stored(_confirmed(pairs, texts, words, percent), folder, f"links-{step}")
        links = links.union(close.select("a", "b"))
        if step <= PIVOT_PASSES:
            touching = close.select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b"))
            merged = merged_labels(touching, f"{folder}/merged-{step}").toDF("cell", "label")
            regions = regions.join(small(merged), "cell", "left").withColumn("cell", F.coalesce("label", "cell")).drop("label")
            regions = stored(_still_divided(regions), folder, f"cells-{step}")

    labels = merged_labels(links, f"{folder}/merged")
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    groups = stored(labels.join(least, "label").select(F.col("node").alias("doc_id"), "component"), folder, "groups")
    return profiles.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _of_sets(words: int, made: Callable[[list[np.ndarray]], pa.Array]):
    """Maps texts to the size and hashes of their shingle sets and what ``made`` gives for the sets."""

    def rows(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([np.bitwise_xor.reduce(mixed(s), initial=0) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([np.add.reduce(mixed(~s)) for s in sets], np.uint64).view(np.int64)),
                made(sets),
            ],
            names=["doc_id", *_KEY, "made"],
        )

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                sets.append(shingle_set(text.as_py(), words))
                held += len(sets[-1])
                if held > _BATCH_SHINGLES:
                    yield rows(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield rows(ids, sets)

    return mapped


def _sketches(sets: list[np.ndarray]) -> pa.Array:
    found = np.array([sketch(s) for s in sets], np.int8)
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * found.shape[1], found.ravel())


def _signatures(percent: int):
    def made(sets: list[np.ndarray]) -> pa.Array:
        owner, found = signatures(sets, percent)
        ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(sets)))].astype(np.int32)
        return pa.ListArray.from_arrays(ends, found.view(np.int64))

    return made


def _united(regions: DataFrame, folder: str, step: int) -> DataFrame:
    """``regions`` (region, node), in which those that overlap much are made one.

    Regions are united if they have the same member of lowest random rank and their
    union has no more pairs than they have together.  All pairs stay, as a union
    holds every member of its regions.
    """
    lowest = F.min_by("node", F.xxhash64("node", F.lit(step))).alias("pivot")
    heads = stored(regions.groupBy("region").agg(lowest, F.count(F.lit(1)).cast("double").alias("n")), folder, "heads")
    unions = stored(regions.join(small(heads), "region").select("pivot", "node").distinct(), folder, "unions")
    apart = heads.groupBy("pivot").agg(F.sum(F.col("n") * F.col("n")).alias("apart"))
    sizes = unions.groupBy("pivot").agg(F.count(F.lit(1)).cast("double").alias("n"))
    fit = small(stored(sizes.join(apart, "pivot").where("n * n <= apart").select("pivot"), folder, "fit"))
    single = heads.join(fit, "pivot", "left_anti").select("region")
    united = unions.join(fit, "pivot", "left_semi").select(F.xxhash64("pivot", F.lit(step)).alias("region"), "node")
    return united.union(regions.join(single, "region", "left_semi"))


def _may_link(percent: int) -> Column:
    """Whether sizes and sketches of x and y leave room for ``percent`` similarity."""
    apart = "aggregate(zip_with(x.sketch, y.sketch, (p, q) -> abs(p - q)), 0, (s, d) -> s + d)"
    sizes = f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    return F.expr(f"x.cell <> y.cell and {sizes} and {200 - (100 - percent)} * {apart} <= {100 - percent} * (x.n + y.n)")


def _to_pivots(regions: DataFrame, percent: int, step: int) -> DataFrame:
    """Pairs of a region's pivot and a member that may link with it."""
    pivot = F.min_by(F.struct("node", "n", "sketch", "cell"), F.xxhash64("node", F.lit(step)))
    pivots = regions.groupBy("region").agg(pivot.alias("p")).select("region", "p.*")
    near = regions.alias("x").join(pivots.alias("y"), (F.col("x.region") == F.col("y.region")) & _may_link(percent))
    return _pairs(near)


def _across(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs of a region's members in different cells that may link."""
    same = F.expr("x.region = y.region and x.node < y.node")
    near = regions.alias("x").join(regions.alias("y"), same & _may_link(percent))
    return _pairs(near)


def _pairs(near: DataFrame) -> DataFrame:
    """The joined members' ids and cells, the same for either order of x and y."""
    ends = {"a": "least(x.node, y.node)", "b": "greatest(x.node, y.node)"}
    cells = {"cell_a": "least(x.cell, y.cell)", "cell_b": "greatest(x.cell, y.cell)"}
    return near.select(*(F.expr(value).alias(name) for name, value in (ends | cells).items()))


def _still_divided(regions: DataFrame) -> DataFrame:
    """The rows of regions that hold more than one cell."""
    cells = regions.groupBy("region").agg(F.min("cell").alias("low"), F.max("cell").alias("high"))
    return regions.join(cells.where("low < high").select("region"), "region", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets, made again from the texts, are similar enough.

    Few pairs get here, so they go to the texts, and only the sets they name are shuffled.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), words).view(np.int64)
                yield pa.RecordBatch.from_pydict({"node": [doc_id.as_py()], "shingles": [found]})

    def of(end: str) -> DataFrame:
        named = small(pairs.select(F.col(end).alias("doc_id")).distinct())
        return texts.join(named, "doc_id", "left_semi").mapInArrow(sets, "node bigint, shingles array<bigint>")

    both = of("a").toDF("a", "x").join(small(pairs), "a").join(of("b").toDF("b", "y"), "b")
    shared = both.select(*pairs.columns, F.size(F.array_intersect("x", "y")).alias("same"), F.expr("size(x) + size(y) total"))
    return shared.where(f"100 * same >= {percent} * (total - same)").select(pairs.columns).distinct()
