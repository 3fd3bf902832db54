"""Exact deduplication against an index of known texts.

The index holds the SHA-256 digest of every distinct text seen so far.  It is a
table of small shards, each a minimal perfect hash: n digests lie in n slots,
and a seed and a short list of displacements say which slot a digest would have.
A slot holds the full digest and the locator of the text's winner, so a lookup
reads one slot and compares all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.storage import ROW_KEY, stored
from tracklake.session import work_dir

SHARD_DIGESTS = 64
_GROUP_DIGESTS = 2  # digests a displacement serves on average
_PRIME = 2**31 - 1
_TRIES = 1 << 20  # displacements tried before a shard starts again with the next seed
_BLOCK = 64  # displacements tried at once
_INDEX = "shard bigint, seed int, shifts array<int>, slots array<struct<digest: binary, winner: bigint, winner_key: bigint, copies: bigint>>"
_HELD = ("digest", "winner", "winner_key", "copies")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 ``digest`` of each whole text and ``ROW_KEY``; null counts as empty.

    Rows that have no key yet get one that holds for a single reading.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col(ROW_KEY) if ROW_KEY in docs.columns else F.monotonically_increasing_id().alias(ROW_KEY)
    return docs.select(F.col("doc_id").cast("bigint"), F.unhex(F.sha2(text, 256)).alias("digest"), key)


def digest_index(digests: DataFrame, path: str) -> DataFrame:
    """Build the index of ``text_digests``, write it to ``path`` and read it.

    The winner of a text is the largest doc_id that has it; of the rows with that
    doc_id, the one with the largest key.
    """
    spark = digests.sparkSession
    known = stored(_winners(digests), path, "known")
    shards = max(1, known.count() // SHARD_DIGESTS)
    a, b = _parts(F.col("digest"))
    slots = known.select(_shard(F.col("digest"), shards).alias("shard"), a.alias("a"), b.alias("b"), *_HELD)
    # Digests are uniform, so a shard holds about SHARD_DIGESTS of them, whatever the texts.
    shard = slots.groupBy("shard").agg(F.collect_list(F.struct("a", "b", *_HELD)).alias("keys"))
    shard.mapInPandas(_hashed, _INDEX).withColumn("shards", F.lit(shards)).write.parquet(f"{path}/index")
    return spark.read.parquet(f"{path}/index")


def known_winners(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``digests`` with ``winner``, ``winner_key`` and ``copies`` from the index; null for unknown texts."""
    first = index.select("shards").first()
    a, b = _parts(F.col("digest"))
    rows = digests.withColumn("shard", _shard(F.col("digest"), first["shards"] if first else 1))
    held = rows.join(index.drop("shards"), "shard", "left")
    start = a * (F.col("seed") + 1) % _PRIME
    shift = F.get("shifts", (start % F.size("shifts")).cast("int"))
    slot = F.get("slots", ((start + b * shift) % _PRIME % F.size("slots")).cast("int"))
    found = held.select(*digests.columns, slot.alias("slot"))
    same = F.col("slot.digest") == F.col("digest")
    return found.select(
        *digests.columns,
        F.coalesce(same, F.lit(False)).alias("known"),
        *(F.when(same, F.col(f"slot.{name}")).alias(name) for name in _HELD[1:]),
    )


def deduplicated(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns a row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, and ``ROW_KEY`` if ``docs`` has it.  With an
    ``index`` of earlier texts, a text known to it is a repeat of its winner there;
    unknown texts are grouped among themselves.  Without one, the rows in the upper
    half of the range of doc_ids are indexed first and all rows looked up in them,
    as the largest doc_id of each text wins.  Null texts equal empty ones.  Exactly
    one row of each group is kept: one with the winning doc_id, or one without
    doc_id if no row of the group has any.  Other columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "exact")
    digests = stored(text_digests(docs), folder, "digests")
    own = index is None
    if own:
        middle = digests.select(F.expr("min(doc_id) + (max(doc_id) - min(doc_id)) div 2")).first()[0]
        index = digest_index(digests.where(F.col("doc_id") > F.lit(middle)), f"{folder}/index")
    found = stored(known_winners(digests, index), folder, "found")
    known = found.where("known")
    if own:
        sizes = known.groupBy("winner_key").agg(F.count("*").alias("copies"))
        known = known.drop("copies").join(sizes, "winner_key").select(*found.columns)
    fresh = found.where("not known").select(*digests.columns)
    fresh = fresh.join(_winners(fresh), "digest").select(*digests.columns, F.lit(False).alias("known"), *_HELD[1:])
    found = known.unionByName(fresh)
    kept = (~F.col("known") | F.lit(own)) & (F.col(ROW_KEY) == F.col("winner_key"))
    return found.select(
        "doc_id",
        F.col("winner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        *([ROW_KEY] if ROW_KEY in docs.columns else []),
    )


def _winners(digests: DataFrame) -> DataFrame:
    """The winner of each digest, the key of its row, and how many rows have the digest."""
    best = F.max(F.struct("doc_id", ROW_KEY))
    found = digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("copies"))
    return found.select("digest", F.col("best.doc_id").alias("winner"), F.col(f"best.{ROW_KEY}").alias("winner_key"), "copies")


def _parts(digest: Column) -> tuple[Column, Column]:
    """Two numbers from a digest, from 1 to ``_PRIME - 1``."""
    number = lambda salt: F.pmod(F.xxhash64(digest, F.lit(salt)), F.lit(_PRIME - 1)) + 1
    return number(0), number(1)


def _shard(digest: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(2)), F.lit(shards))


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give the keys of each shard different slots."""
    for batch in batches:
        rows = []
        for shard, keys in zip(batch["shard"], batch["keys"], strict=True):
            a, b = (np.array([key[part] for key in keys], np.int64) for part in "ab")
            seed, shifts, places = placed(a, b)
            slots = [None] * len(keys)
            for key, place in zip(keys, places, strict=True):
                slots[place] = {name: key[name] for name in _HELD}
            rows.append((shard, seed, shifts, slots))
        yield pd.DataFrame(rows, columns=["shard", "seed", "shifts", "slots"])


def placed(a: np.ndarray, b: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """A seed, displacements and a slot for each of n keys, so that they fill n slots.

    The slot of a key is ``(start + b * shift) % _PRIME % n``, where ``start`` is
    ``a * (seed + 1) % _PRIME`` and ``shift`` that of the key's group.  As ``b`` is
    never 0, the shifts lead a key to every slot.  Keys of one group may still
    exclude each other; then the next seed makes other groups.
    """
    if len(set(zip(a.tolist(), b.tolist(), strict=True))) < len(a):
        raise ValueError("two digests have equal hash values")
    seed = 0
    while (found := _with_seed(a * (seed + 1) % _PRIME, b)) is None:
        seed += 1
    return seed, *found


def _with_seed(start: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    n = len(start)
    shifts = np.zeros(-(-n // _GROUP_DIGESTS), np.int64)
    places, free = np.zeros(n, np.int64), np.ones(n, bool)
    group = start % len(shifts)
    sizes = np.bincount(group, minlength=len(shifts))
    for at in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
        keys = np.flatnonzero(group == at)
        for first in range(0, _TRIES, _BLOCK):
            tried = (start[keys, None] + b[keys, None] * np.arange(first, first + _BLOCK)) % _PRIME % n
            ordered = np.sort(tried, axis=0)
            fits = free[tried].all(axis=0) & (ordered[1:] != ordered[:-1]).all(axis=0)
            if fits.any():
                break
        else:
            return None
        best = int(fits.argmax())
        shifts[at], places[keys] = first + best, tried[:, best]
        free[places[keys]] = False
    return shifts, places
