"""Periodic runs against a plain search of every stretch."""

import random

from tracklake.llm.periodic_runs import periodic_runs, word_runs


def _plain_runs(words, least):
    found = set()
    for period in range(len(words) // 2, 0, -1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.discard(next((run for run in found if run[0] == start and run[0] + run[1] == end + period), None))
                found.add((start, end + period - start, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts():
    pick = random.Random(4)
    texts = [[], ["a"], ["a"] * 40, list("abcabcabcabcab"), list("abababababab" * 3 + "c" + "ab" * 9)]
    for size in range(150):
        words = [pick.choice("abc"[: 1 + size % 3]) for _ in range(pick.randrange(60))]
        block = words[: pick.randrange(1, 9)]
        texts.append(words + block * pick.randrange(6) + words)
    return texts


def test_runs_equal_a_plain_search():
    for least in (2, 12):
        texts = _texts()
        found = word_runs([[word.encode() for word in words] for words in texts], least)
        for words, (start, length, period) in zip(texts, found, strict=True):
            assert list(zip(start, length, period, strict=True)) == _plain_runs(words, least), words


def test_repeats_are_dropped_and_odd_rows_kept(spark):
    long = " ".join(map(str, range(150_000)))
    rows = [
        (1, "x " + "a b c " * 5 + "y", 0), (1, "x " + "a b c " * 5 + "y", 0), (2, None, 0), (3, " \n\t", 0), (None, "é é " * 8, 0),
        (4, long, 0), (5, "one\x0btwo  three", 0), (6, "ok\x00 " * 100_000, 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    got = sorted(map(tuple, periodic_runs(docs).collect()), key=lambda row: (row[0] or 0, row[1]))
    assert got == [
        (None, 16, [(0, 16, 1)], "é"),
        (1, 17, [(1, 15, 3)], "x a b c y"), (1, 17, [(1, 15, 3)], "x a b c y"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 150_000, [], long), (5, 3, [], "one two three"), (6, 100_000, [(0, 100_000, 1)], "ok\x00"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
