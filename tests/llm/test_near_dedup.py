"""Near-duplicate groups, against a comparison of all pairs."""

import random

from marquee.llm import near_dedup
from marquee.llm.components import connected_components
from marquee.llm.near_dedup import near_duplicates
from marquee.llm.storage import Scratch


def groups(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def directly(docs, size):
    sets = {}
    for doc, text in docs:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {doc: (len(sets[doc]), least, least == doc) for doc, least in groups(sets, links).items()}


def test_equals_the_comparison_of_all_pairs(spark, monkeypatch):
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefgh", k=3)) for _ in range(500)]
    originals = [dice.choices(words, k=dice.randint(30, 120)) for _ in range(25)]
    docs = []
    for i in range(250):
        text = list(originals[min(i % 40, 24)])  # one original has many copies
        for _ in range(dice.randint(0, len(text) // 12)):
            text[dice.randrange(len(text))] = dice.choice(words)
        docs.append((i, " ".join(text)))
    docs += [(300, None), (301, ""), (302, " \n"), (303, "one"), (304, "ONE"), (305, "a b"), (306, "a b a b a b"), (307, "b a")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS n", "'k' AS key")
    for size, crowded in ((2, 100), (2, 5), (5, 100)):
        monkeypatch.setattr(near_dedup, "_CROWDED", crowded)
        assert {r[0]: tuple(r[1:]) for r in near_duplicates(frame, size).collect()} == directly(docs, size)


def test_a_crowded_document_may_share_its_rare_shingles_with_one_that_is_not(spark):
    postings = spark.createDataFrame(
        [(1, 1, 100, 60, True), (1, 2, 100, 100, False), (2, 3, 100, 60, True), (2, 4, 100, 100, True)],
        "key long, id long, n long, common long, crowded boolean")
    grouped = spark.createDataFrame([], "node long, component long")
    rare = spark.createDataFrame([], "id long, shingle long")
    pairs = near_dedup._still_apart(postings, grouped, rare, 80, Scratch(spark, "test"))
    assert [tuple(r) for r in pairs.collect()] == [(1, 2)]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = groups({n for link in links for n in link}, links)
    assert {r[0]: r[1] for r in found.collect()} == {n: least for n, least in expected.items() if n != least}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
