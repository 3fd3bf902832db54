"""Archives, URL rules, mixing, toxicity and sharding on small made-up tables."""

import gzip
import hashlib
import random
from base64 import b32encode
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tracklake.llm import mixing, sharding, toxicity, url_filter, warc


def test_archives_return_every_page_and_one_payload_for_equal_ones(spark, tmp_path):
    trap = "WARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(1, "http://a/\nx: y", "same"), (2, None, "same"), (3, "http://b/", trap), (4, "u", None), (5, "u", ""), (6, "u", "é" * 99)]
    rows = spark.createDataFrame([(*p, 0) for p in pages], "page_id bigint, url string, html string, sha1 int").repartition(3)
    warc.archive_pages(rows, str(tmp_path))
    found = {r.record_id: r for r in warc.warc_reader(spark, str(tmp_path)).collect()}
    assert len(found) == 6
    for page_id, _, html in pages:
        row, payload = found[f"urn:page:{page_id}"], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == "sha1:" + b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = {1: "urn:page:2", 4: "urn:page:5"}.get(page_id)
        assert (row.record_type, row.refers_to) == (("revisit", revisit) if revisit else ("response", None))
        assert row.payload is None if revisit else bytes(row.payload) == payload
    only = warc.warc_reader(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert {r.record_id for r in only.collect()} == {"urn:page:1", "urn:page:4"}
    bare = warc.warc_reader(spark, str(tmp_path), payloads=False).collect()
    assert {r.record_id: r.asDict() for r in bare} == {k: {**r.asDict(), "payload": None} for k, r in found.items()}


def test_compressed_archives_of_others_are_read(spark, tmp_path):
    """Made-up records: a member each, one without a content length, one that is no HTTP message."""
    def member(kind, content, block):
        return gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")

    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(
        member("warcinfo", "application/warc-fields", b"a: b\r\n") + member("response", "application/http; msgtype=response", http + b"\r\nbody\n")
        + member("response", "application/http; msgtype=response", http)
    )
    for payloads in (True, False):
        got = [(r.record_type, r.payload_bytes, r.payload and bytes(r.payload)) for r in warc.warc_reader(spark, str(tmp_path), payloads).collect()]
        texts = [b"a: b\r\n", b"\r\nbody\n", b""] if payloads else [None] * 3
        kinds = zip(["warcinfo", "response", "response"], [6, 7, 0], strict=True)
        assert got == [(kind, size, text) for (kind, size), text in zip(kinds, texts, strict=True)]


def test_archive_paths_without_a_scheme_are_on_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    assert warc._qualified(spark, "/shared/a") == "file:///shared/a" and warc._qualified(spark, "s3://b/a") == "s3://b/a"
    conf.set("fs.defaultFS", "viewfs://pages/")
    conf.set("fs.viewfs.mounttable.pages.link./shared", "file:///tmp")
    try:
        assert warc._qualified(spark, "/shared/a") == "viewfs://pages/shared/a"
    finally:
        conf.set("fs.defaultFS", before)


def test_longest_rule_that_fits_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow"), ("a.com", "/x/pa", "allow"), (None, "/", "block")]
    urls = {
        "http://A.com/x/": ("a.com/x/", "block"), "https://www.a.com/x/y?q#f": ("www.a.com/x/", "allow"), "http://b.a.com/x/page": ("a.com/x/pa", "allow"),
        "http://ba.com/x/": ("com/", "allow"), "http://a.com": (None, "none"), "a.com/x/": (None, "none"), None: (None, "none"), "http://net/" + "x/" * 3000: (None, "none"),
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)] * 2, "page_id bigint, url string, rule string")
    found = url_filter.url_verdicts(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), "none").collect()
    assert Counter((r.page_id, r.rule, r.verdict) for r in found) == {(i, *v): 2 for i, v in enumerate(urls.values())}
    assert url_filter.url_verdicts(pages.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    rows += [(None, "w", "a"), (None, None, "tiny"), (7, "w w", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mixed_copies(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_copies(docs.repartition(5)).collect()))
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size
    # Shares by hand: sources a, b, c, tiny, null weigh 5, 2, 1, 5, 2; those that would pass 3 times their size stop there.
    weights, left, expected = dict(zip(["a", "b", "c", "tiny", None], [5, 2, 1, 5, 2], strict=True)), sum(size.values()), {}
    while over := [s for s in weights if left * weights[s] / sum(weights.values()) > 3 * size[s]]:
        expected |= {s: 3 * size[s] for s in over}
        left -= sum(3 * size[s] for s in over)
        weights = {s: w for s, w in weights.items() if s not in over}
    expected |= {s: left * w / sum(weights.values()) for s, w in weights.items()}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert mixing.mixture(docs).count() == sum(r.copies for r in got)
    assert mixing.mixed_copies(docs.limit(0)).count() == 0


def test_shards_are_even_gapless_and_whole(spark):
    rows = spark.range(1003).select(F.when(F.col("id") > 2, F.col("id") % 700).alias("row"), F.lit("x").alias("part")).repartition(5)
    got = sharding.sharded(rows, 8).select("row.*", "shard", "slot").collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {125, 126} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r[0] for r in got) == Counter(r[0] for r in rows.collect())
    assert sharding.sharded(rows.limit(0), 8).count() == 0


def test_counts_drawn_follow_the_hypergeometric_law():
    rng = random.Random(1)
    draws = [sharding.hypergeometric(30, 70, 20, rng) for _ in range(20_000)]
    mean = sum(draws) / len(draws)
    variance = sum((d - mean) ** 2 for d in draws) / len(draws)
    assert mean == pytest.approx(6, abs=0.05) and variance == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)


def test_toxicity_finds_insults_it_was_not_shown(spark):
    # Made-up texts: the insults are invented words.
    rng = random.Random(2)
    plain, rude = [f"word{chr(97 + i % 26)}{i}" for i in range(200)], ["gronkface", "blurghead", "snarfwit"]
    rows, labels = [], []
    for i in range(1200):
        words = rng.choices(plain, k=60)
        toxic = i % 6 == 0
        if toxic:
            words[rng.randrange(60)] = rng.choice(rude)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id bigint, text string")
    model = toxicity.fitted(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    got = {r.doc_id: r.score for r in model.scored(docs).collect()}
    held = [r.doc_id for r in docs.where(toxicity.held_out(F.col("doc_id"))).collect()]
    right = [(got[i] >= 0.5) == bool(labels[i][1]) for i in held if i < 1200]
    assert len(got) == 1202 and sum(right) >= 0.97 * len(right) > 100 and got[5000] < 0.5


def test_without_examples_of_both_kinds_all_texts_score_alike(spark):
    docs = spark.createDataFrame([(i, "some text") for i in range(40)] + [(None, None)], "doc_id bigint, text string")
    for toxic, score in ((None, 0.0), (0, 0.0), (1, 1.0)):
        labels = spark.createDataFrame([(i, toxic) for i in range(40)], "doc_id bigint, toxic int")
        got = toxicity.fitted(docs, labels).scored(docs).collect()
        assert len(got) == 41 and {r.score for r in got} == {score}
