"""Short codes for vectors: each part of a vector becomes the index of a codebook entry.

Components are scaled to integers, so every distance and mean is exact and any
engine gives the same codes.  The nearest entry is searched with a tree of
split points (a GNAT): a node stores how near and how far from each split point
the entries below every other one lie, and a query's distance to one split point
then rules out whole subtrees by the triangle inequality.  Roots are rounded so
that a subtree goes only if all of its entries are truly farther than the best
one known, so ties are always seen and the lower index wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 29  # squared distances of larger integers may not fit 64 bits
_SPLITS = 8


@dataclass
class Split:
    """Split points of some entries, bounds of their distances to each subtree, and the subtrees."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    below: list[Split | None]


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding`` is not null and holds finite numbers only."""
    return vectors.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")


def fitted(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for ``usable`` vectors: integers of shape (parts, entries, width).

    They start as the parts of the ``entries`` smallest vec_ids; if an id repeats,
    its least vector counts.  Each round replaces every entry by the mean of the
    parts nearest to it, rounded down.  Fewer ids give fewer entries, and no row
    an empty array.  All vectors must have one length, a multiple of ``parts``.
    """
    ids = vectors.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    ids = [row.vec_id for row in ids.collect()]
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("embedding").alias("x")).orderBy("vec_id").collect()
    if not first:
        return np.empty((parts, 0, 0), np.int64)
    books = _integers(np.array([row.x for row in first], np.float64), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _means(vectors, books)
    return books


def encoded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` of each usable vector, its ``code``, a byte a part, and the squared ``error``."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [split_tree(book) for book in books]
        for batch in batches:
            nearest, error = _assigned(batch.column(2), books, trees)
            codes = pa.array([row.tobytes() for row in nearest.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], codes, pa.array(error.sum(1))], names=names)

    names = ["vec_id", "label", "code", "error"]
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("int"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(coded, "vec_id bigint, label int, code binary, error bigint")


def decoded(codes: np.ndarray, books: np.ndarray) -> np.ndarray:
    """The vectors that rows of entry indexes stand for."""
    return np.concatenate([book[codes[:, part]] for part, book in enumerate(books)], axis=1) / SCALE


def _means(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that no part is nearest to stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [split_tree(book) for book in books]
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            nearest, _ = _assigned(batch.column(0), books, trees)
            values = _integers(_matrix(batch.column(0)), parts).reshape(-1, width)
            slots = (nearest + np.arange(parts) * entries).ravel()
            np.add.at(sums, slots, np.c_[values, np.ones(len(values), np.int64)])
        slot, place = np.divmod(np.arange(sums.size), width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(place), pa.array(sums.ravel())], names=["slot", "place", "total"])

    rows = vectors.select(F.col("embedding").cast("array<double>"))
    sums = np.zeros((parts * entries, width + 1), np.int64)
    # One row for each number of the codebooks, however many vectors there are.
    for row in rows.mapInArrow(totals, "slot long, place long, total long").groupBy("slot", "place").agg(F.sum("total")).collect():
        sums[row[0], row[1]] = row[2]
    counts = sums[:, -1:]
    means = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), books.reshape(-1, width))
    return means.reshape(books.shape)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Scaled integer components, cut into (vector, part, place)."""
    scaled = np.floor(vectors * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a component is beyond {LARGEST // SCALE}")
    return scaled.astype(np.int64).reshape(len(vectors), parts, -1)


def _assigned(column: pa.Array, books: np.ndarray, trees: list[Split]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector's parts and the squared distances to them."""
    values = _integers(_matrix(column), len(books)) if len(column) else np.empty((0, len(books), 0), np.int64)
    found = [nearest_entries(values[:, part], book, trees[part]) for part, book in enumerate(books)]
    return np.stack([index for index, _ in found], 1), np.stack([error for _, error in found], 1)


def _squares(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(rows - point).sum(-1)


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole numbers at most 1 from the square roots."""
    return np.sqrt(squares.astype(np.float64)).astype(np.int64)


def split_tree(book: np.ndarray, members: np.ndarray | None = None) -> Split | None:
    """The tree over the entries of ``book`` that ``members`` lists."""
    members = np.arange(len(book)) if members is None else members
    if not len(members):
        return None
    distances = [_squares(book[members], book[members[0]])]
    places = [0]
    while len(places) < min(_SPLITS, len(members)):
        apart = np.min(distances, axis=0)
        apart[places] = -1
        places.append(int(apart.argmax()))
        distances.append(_squares(book[members], book[members[places[-1]]]))
    distances = np.array(distances)
    owner = distances.argmin(0)
    owner[places] = np.arange(len(places))
    groups = [owner == at for at in range(len(places))]
    low = np.array([[_root(d[group].min()) - 1 for group in groups] for d in distances])
    high = np.array([[_root(d[group].max()) + 1 for group in groups] for d in distances])
    rest = np.ones(len(members), bool)
    rest[places] = False
    return Split(members[places], low, high, [split_tree(book, members[group & rest]) for group in groups])


def nearest_entries(queries: np.ndarray, book: np.ndarray, tree: Split | None) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nearest entry, the lowest of equally near ones, and its squared distance."""
    found = np.full(len(queries), len(book))
    best = np.full(len(queries), np.iinfo(np.int64).max)
    todo = [(tree, np.arange(len(queries)))] if tree else []
    while todo:
        node, rows = todo.pop()
        open_ = np.ones((len(rows), len(node.points)), bool)
        for at, point in enumerate(node.points):
            here = np.flatnonzero(open_[:, at])
            asked = rows[here]
            squares = _squares(queries[asked], book[point])
            better = (squares < best[asked]) | ((squares == best[asked]) & (point < found[asked]))
            best[asked[better]], found[asked[better]] = squares[better], point
            distance, reach = _root(squares)[:, None], _root(best[asked])[:, None] + 1
            open_[here] &= (node.low[at] <= distance + 1 + reach) & (node.high[at] >= distance - 1 - reach)
        todo += [(child, rows[open_[:, at]]) for at, child in enumerate(node.below) if child and open_[:, at].any()]
    return found, best
