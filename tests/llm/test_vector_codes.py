"""Vector codes against plain loops over integers."""

import math

import numpy as np

from tracklake.llm import vector_codes


def _plain_codes(rows, parts, entries, rounds):
    kept = [(i, x) for i, x, _ in rows if x is not None and all(v is not None and math.isfinite(v) for v in x)]
    cut = lambda x: [[math.floor(256 * v) for v in x[at : at + len(x) // parts]] for at in range(0, len(x), len(x) // parts)]
    cuts = [cut(x) for _, x in sorted(kept, key=lambda row: row[0])]
    books = [[part[at] for part in cuts[:entries]] for at in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for at, book in enumerate(books):
            groups = {}
            for row in cuts:
                groups.setdefault(nearest(row[at], book)[1], []).append(row[at])
            books[at] = [[sum(c) // len(c) for c in zip(*groups[k])] if k in groups else book[k] for k in range(len(book))]
    coded = {i: [nearest(part, book) for part, book in zip(cut(x), books)] for i, x in kept}
    return books, {i: (bytes(k for _, k in pairs), sum(error for error, _ in pairs)) for i, pairs in coded.items()}


def test_codes_equal_plain_loops(spark):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(0, 0.1, (400, 12)), 2).tolist()
    rows = [(i, x, i % 3 or None) for i, x in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 12, 1), (-3, [math.nan] * 12, 1), (-4, [math.inf] * 12, 1), (900, vectors[7], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5)
    kept = vector_codes.usable(frame)
    books = vector_codes.fitted(kept, parts=4, entries=30)
    got = {row.vec_id: (bytes(row.code), row.error) for row in vector_codes.encoded(kept, books).collect()}
    plain_books, plain = _plain_codes([(i, np.float32(x).tolist() if x and x[0] is not None else x, y) for i, x, y in rows], 4, 30, 2)
    assert books.tolist() == plain_books and got == plain
    codes = np.array([list(got[i][0]) for i in range(400)])
    assert abs(vector_codes.decoded(codes, books) - vectors).max() < 0.3
    none = kept.limit(0)
    assert vector_codes.encoded(none, vector_codes.fitted(none)).count() == 0


def test_search_sees_every_tie():
    random = np.random.default_rng(6)
    for entries in (1, 2, 9, 64, 200):
        book = random.integers(-4, 5, (entries, 3))
        queries = random.integers(-5, 6, (500, 3))
        squares = np.square(queries[:, None] - book).sum(-1)
        found, error = vector_codes.nearest_entries(queries, book, vector_codes.split_tree(book))
        assert (found == squares.argmin(1)).all() and (error == squares.min(1)).all()
