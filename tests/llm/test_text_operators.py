"""Quality rules, line removal, exact deduplication and tokenizing against plain Python."""

import os
import random
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from tracklake.llm import exact_dedup, line_dedup, quality_rules, sentencepiece_codec

WORD = r"[^\x20\x09-\x0D]+"


def test_counts_equal_a_plain_count(spark):
    phrase = "one two three four five six seven eight nine"
    texts = [
        None, "", " \n\t", "a " * 30, f"{phrase} x {phrase} y {phrase[:20]}", "a\n\nb\na\n a\nb", "# $x |<é>| 100% 𝄞𝄞",
        "\x1c \x0b\x00 　", "w" * 100_000, " ".join(map(str, range(500))) + " " + phrase + " " + phrase,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        row = got[doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
        ), text
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_lines_of_much_of_a_site_are_dropped(spark):
    pages = [(i, "a", ["menu", f"story {i}", "menu"] + ["rare"] * (i < 2)) for i in range(10)]
    pages += [(20, "b", ["menu", "text"]), (21, None, ["menu"]), (22, "a", None), (None, "a", [])]
    rows = spark.createDataFrame(pages, "page_id bigint, host string, lines array<string>")
    got = {r.page_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.without_boilerplate(rows).collect()}
    assert got[0] == (4, 2, "story 0\nrare") and got[9] == (3, 2, "story 9")
    assert got[20] == (2, 0, "menu\ntext") and got[21] == (1, 0, "menu") and got[22] == got[None] == (0, 0, "")
    assert line_dedup.without_boilerplate(rows.limit(0)).count() == 0


def test_small_sites_lose_their_frame_but_no_copied_article(spark):
    article = "a long article that both pages carry"
    pages = [(i, "framed", ["menu", f"story {i}"]) for i in range(3)]
    pages += [(i, "copied", ["menu", article, f"day {i}"]) for i in (10, 11)] + [(i, "same", ["menu", article]) for i in (20, 21)]
    pages += [(i, "partly", ["menu" if i < 32 else "none", f"story {i}"]) for i in (30, 31, 32)]
    rows = spark.createDataFrame(pages, "page_id bigint, host string, lines array<string>")
    got = {r.page_id: r.text for r in line_dedup.without_boilerplate(rows).collect()}
    assert got == {i: f"story {i}" if host == "framed" else "\n".join(lines) for i, host, lines in pages}


def test_one_rule_for_sites_of_every_size(spark):
    """Against a plain count; the bound is the root of the equation that Wilson's interval solves."""
    def surely(n, pages):
        low, high = 0.0, n / pages
        for _ in range(60):
            p = (low + high) / 2
            low, high = (p, high) if n / pages - p > line_dedup.CERTAINTY * (p * (1 - p) / pages) ** 0.5 else (low, p)
        return low

    rng = random.Random(6)
    pages = []
    for host, size in enumerate([1, 2, 3, 4, 5, 5, 8, 13, 40, 150]):
        shares = [rng.random() for _ in range(12)]
        pages += [(f"h{host}", [f"line {k}" for k, share in enumerate(shares) if rng.random() < share] + [f"own {i}"] * 2) for i in range(size)]
    pages += [("five", ["menu" if i < 4 else "none", f"story {i}"]) for i in range(5)]
    pages += [("copies", ["an article", "its end"])] * 30 + [("copies", [f"page {i}"]) for i in range(9)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id bigint, host string, lines array<string>")
    got = {r.page_id: r.text for r in line_dedup.without_boilerplate(rows).collect()}
    different = {(host, tuple(lines)) for host, lines in pages}
    total, having = Counter(h for h, _ in different), Counter((h, line) for h, lines in different for line in set(lines))
    for i, (host, lines) in enumerate(pages):
        kept = [x for x in lines if having[host, x] < 2 or surely(having[host, x], total[host]) <= line_dedup.RATIO]
        assert got[i] == "\n".join(kept), (host, lines)
    assert got[len(pages) - 1] == "page 8" and "menu" not in got[pages.index(("five", ["menu", "story 0"]))]


def test_html_lines(spark):
    html = "<p>One <b>two</b></p><script>var t='</p>'</script><!-- no -->\nThree<br>"
    row = spark.createDataFrame([(html,)], "html string").select(line_dedup.html_lines(F.col("html"))).first()
    assert row[0] == ["One", "two", "Three"]


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(i, f"text {i % 300}", 0) for i in range(900)] + [(1000, None, 0), (1001, "", 0), (None, "text 1", 0), (None, "only", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, winner int")
    got = exact_dedup.deduplicated(docs).collect()
    best, size = {}, Counter(text or "" for _, text, _ in rows)
    for doc_id, text, _ in rows:
        best[text or ""] = max(-1 if doc_id is None else doc_id, best.get(text or "", -1))
    expected = Counter((i, best[t or ""] if best[t or ""] >= 0 else None, size[t or ""]) for i, t, _ in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.deduplicated(docs.limit(0)).count() == 0


def test_one_of_several_equal_rows_stays(spark, tmp_path):
    rows = [(5, "a"), (5, "a"), (3, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    empty = exact_dedup.digest_index(exact_dedup.text_digests(docs.limit(0)), str(tmp_path))
    for index in (None, empty):
        kept = exact_dedup.deduplicated(docs, index).where("kept").collect()
        assert Counter((r.doc_id, r.group_size) for r in kept) == Counter([(5, 3), (None, 2), (7, 1), (7, 1)])


def test_known_texts_are_repeats_and_new_ones_group_apart(spark, tmp_path):
    old = spark.createDataFrame([(1, "old"), (2, "older"), (3, "old")], "doc_id bigint, text string")
    index = exact_dedup.digest_index(exact_dedup.text_digests(old), str(tmp_path))
    new = spark.createDataFrame([(10, "old"), (11, "new"), (12, "new"), (13, "newer")], "doc_id bigint, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.deduplicated(new, index).collect()}
    assert got == {10: (3, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True)}


def test_every_shard_of_random_digests_finds_its_slots(spark):
    """Two million keys: a search that only most shards could end would show here."""
    def filled(batches):
        for batch in batches:
            for seed in batch["id"]:
                random = np.random.default_rng(seed)
                for n in [1, 2, 3, *random.poisson(exact_dedup.SHARD_DIGESTS, 250)]:
                    _, _, places = exact_dedup.placed(*random.integers(1, 2**31 - 1, (2, n)))
                    assert sorted(places) == list(range(n))
            yield batch

    assert spark.range(0, 125, 1, 25).mapInPandas(filled, "id bigint").count() == 125


def test_keys_that_exclude_each_other_get_another_seed(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_TRIES", exact_dedup._BLOCK)
    random = np.random.default_rng(3)
    seeds = set()
    for _ in range(50):
        seed, _, places = exact_dedup.placed(*random.integers(1, 2**31 - 1, (2, 64)))
        assert sorted(places) == list(range(64))
        seeds.add(seed)
    assert max(seeds) > 0


def test_ids_and_texts_equal_the_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", None, " ", "  two  blanks ", "a\n b\tc", "▁mark▁▁", "<s> </s> <unk>", "naïve 中文 𝄞 \x00", "x" * 5000, "word " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sentencepiece_codec.decoded(sentencepiece_codec.encoded(docs, path), path).collect()
    assert sorted(sentencepiece_codec.encoded(docs, path, with_text=True).collect(), key=str) == sorted(got, key=str)
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.ids == ids and row.text == library.decode(ids)
