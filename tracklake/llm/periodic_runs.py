"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period p that is at least 2p words
long and that no neighbouring word extends.  Each run ends in exactly one square
(a block followed by itself) whose next word breaks the period.  Such a square
is a pair of suffixes, p words apart, whose longest common prefix is p words.

The suffixes of many texts are sorted at once by prefix doubling.  Every entry of
the common-prefix array splits an interval of the suffix array in two; the
suffixes of the smaller side look up whether the suffix p words before or after
them lies on the other side.  That is n log n lookups at most.  The squares found
are turned to the left as far as the period reaches, which gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_WORDS = 100_000
_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """The runs of at least ``least_words`` words in every text, and the text without their repeats.

    Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` ordered by
    start and period, and ``collapsed``, the words joined by single blanks, without
    those that some run holds after its first period.  Words are separated by
    blanks and the control characters U+0009 to U+000D.  A null text has no words.
    Texts are worked on whole; other columns are ignored.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids.append(doc_id.as_py())
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held > BATCH_WORDS:
                    yield _rows(ids, texts, least_words)
                    ids, texts, held = [], [], 0
            if ids:
                yield _rows(ids, texts, least_words)

    rows = docs.select(F.col("doc_id").cast("bigint"), F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    return rows.mapInArrow(found, _SCHEMA)


def _rows(ids: list, texts: list[list[bytes]], least_words: int) -> pa.RecordBatch:
    runs = word_runs(texts, least_words)
    collapsed = []
    for words, (start, length, period) in zip(texts, runs, strict=True):
        if len(start):
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
        collapsed.append(b" ".join(words))
    parts = [pa.array(np.concatenate(column), pa.int64()) for column in zip(*runs, strict=True)]
    ends = np.r_[0, np.cumsum([len(start) for start, _, _ in runs])].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(map(len, texts), pa.int64()),
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, fields=list(_RUNS.value_type))),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ],
        names=["doc_id", "n_words", "runs", "collapsed"],
    )


def word_runs(texts: list[list[bytes]], least_words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text, given as words, the starts, lengths and periods of its runs."""
    known: dict[bytes, int] = {}
    for words in texts:
        for word in words:
            known.setdefault(word, len(known) + 1)
    # A text is followed by an end mark (0), and no two texts share a first rank.
    starts = np.r_[0, np.cumsum([len(words) + 1 for words in texts])]
    size = int(starts[-1])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    codes = np.zeros(size, np.int64)
    for words, start in zip(texts, starts[:-1], strict=True):
        codes[start : start + len(words)] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    levels = _prefix_ranks(owner * (len(known) + 1) + codes)
    place, period = _last_squares(levels)
    begin = _earliest(place, period, levels)
    end = place + 2 * period
    # A block that is itself a repeat gives the same stretch with a longer period.
    order = np.lexsort((period, end, begin))
    begin, end, period = begin[order], end[order], period[order]
    first = np.r_[True, (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])][: len(begin)]
    kept = first & (end - begin >= least_words)
    begin, end, period = begin[kept], end[kept], period[kept]
    order = np.lexsort((period, begin))
    begin, end, period = begin[order], end[order], period[order]
    cuts = np.searchsorted(begin, starts)
    return [
        (begin[a:b] - start, end[a:b] - begin[a:b], period[a:b])
        for a, b, start in zip(cuts[:-1], cuts[1:], starts[:-1], strict=True)
    ]


def _prefix_ranks(first: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until no two are equal.

    A rank is the number of suffixes that sort before the group of equal ones, so
    the last array is the inverse of the suffix array.
    """
    size = len(first)
    order = np.argsort(first, kind="stable")
    ranks = np.empty(size, np.int32)
    ranks[order] = _group_starts(first[order])
    levels = [ranks]
    active = order[_repeated(ranks[order])]
    width = 1
    while len(active):
        before = levels[-1]
        # Suffixes of equal ranks have no end mark within ``width`` words, so the next ones exist.
        key = before[active].astype(np.int64) * size + before[active + width]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group = before[active]
        ranks = before.copy()
        ranks[active] = group + _group_starts(key) - _group_starts(group)
        levels.append(ranks)
        active = active[_repeated(key)]
        width *= 2
    return levels


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, the index of the first equal one."""
    new = np.r_[True, values[1:] != values[:-1]][: len(values)]
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0)) if len(values) else new.astype(np.int64)


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which sorted values equal a neighbour."""
    same = values[1:] == values[:-1]
    return np.r_[same, False][: len(values)] | np.r_[False, same][: len(values)]


def _last_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose next word breaks the period."""
    inverse = levels[-1]
    size = len(inverse)
    suffixes = np.empty(size, np.int64)
    suffixes[inverse] = np.arange(size)
    common = np.zeros(size + 1, np.int64)
    near = 1 + np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]])
    a, b = suffixes[near - 1], suffixes[near]
    for step, ranks in reversed(list(enumerate(levels))):
        same = ranks[np.minimum(a, size - 1)] == ranks[np.minimum(b, size - 1)]
        common[near[same]] += 1 << step
        a, b = a + (same << step), b + (same << step)
    # The entry at ``near`` splits its interval into [left, near) and [near, right).
    left = _nearest(common, near, -1, strictly=False)
    right = _nearest(common, near, 1, strictly=True)
    fewer = near - left <= right - near
    lengths = np.where(fewer, near - left, right - near)
    entry = np.repeat(np.arange(len(near)), lengths)
    offset = np.arange(len(entry)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    suffix = suffixes[np.where(fewer, left, near)[entry] + offset]
    low, high = np.where(fewer, near, left)[entry], np.where(fewer, right, near)[entry]
    period = common[near][entry]
    squares = []
    for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
        inside = (other >= 0) & (other < size)
        rank = inverse[np.where(inside, other, 0)]
        hit = inside & (rank >= low) & (rank < high)
        squares.append((start[hit], period[hit]))
    return tuple(np.concatenate(column) for column in zip(*squares, strict=True))


def _nearest(values: np.ndarray, places: np.ndarray, step: int, strictly: bool) -> np.ndarray:
    """The nearest place before or after each of ``places`` with a smaller value, or an equal one unless ``strictly``.

    ``values`` is 0 at both ends and positive at ``places``.  Places jump along the
    jumps of those they reach, so chains halve with every pass.
    """
    jump = np.arange(len(values)) + step
    open_ = places
    while len(open_):
        reached = values[jump[open_]]
        open_ = open_[reached >= values[open_] if strictly else reached > values[open_]]
        jump[open_] = jump[jump[open_]]
    return jump[places]


def _earliest(place: np.ndarray, period: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """How far to the left each square's period reaches."""
    for step, ranks in reversed(list(enumerate(levels))):
        before = place - (1 << step)
        inside = np.maximum(before, 0)
        same = (before >= 0) & (ranks[inside] == ranks[inside + period])
        place = np.where(same, before, place)
    return place
