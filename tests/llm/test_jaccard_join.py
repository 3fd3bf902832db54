import random

import pytest

from tracklake.llm.jaccard_join import _united, similar_documents


def expected_groups(rows, words, percent):
    """Every pair compared, one by one."""
    sets = []
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        width = min(words, len(tokens))
        sets.append({tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)} if tokens else set())
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, _) in enumerate(rows):
        for j, (b, _) in enumerate(rows[:i]):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: (len(s), root(doc_id)) for (doc_id, _), s in zip(rows, sets, strict=True)}


def invented_corpus(seed):
    """Made-up texts: chains of edited copies, a passage that many share, and short texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.choice([3, 12, 40, 150, 400]))
        for _ in range(rng.choice([1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(1 + len(text) // 40)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randrange(1, 40))) for _ in range(40)]
    texts += ["", None, " \t\n", "Alone", "alone", "two Words", "TWO\nwords", "É a b", "é a b"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize(("seed", "words", "percent"), [(1, 3, 90), (2, 5, 80), (3, 1, 70)])
def test_groups_equal_those_of_all_pairs(spark, seed, words, percent):
    rows = invented_corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == expected_groups(rows, words, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d", 1), (None, "a b c d", 1), (2, "a b c d", 1), (2, "a b c d", 1), (1, "x", 2), (2, "x", 3)],
        "doc_id bigint, text string, component_id int",
    )
    got = sorted(map(tuple, similar_documents(docs, 3, 90).collect()), key=str)
    assert got == [(1, 1, 1), (2, 1, 1), (2, 2, 1), (2, 2, 1), (None, 2, None), (None, 2, None)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_regions_of_one_family_are_united_without_losing_a_pair(spark, tmp_path):
    rng = random.Random(4)
    members = {region: rng.sample(range(40), 35) for region in range(200)} | {900: [1, 70], 901: [70, 71]}

    def pairs(rows):
        held = {}
        for region, node in rows:
            held.setdefault(region, set()).add(node)
        found = [(a, b) for nodes in held.values() for a in nodes for b in nodes if a < b]
        return len(found), set(found)

    rows = [(region, node) for region, nodes in members.items() for node in nodes]
    regions = spark.createDataFrame(rows, "region bigint, node bigint")
    looked_at, wanted = pairs(rows)
    left, kept = pairs(_united(regions, str(tmp_path), 1).collect())
    assert kept >= wanted and left < looked_at / 10
