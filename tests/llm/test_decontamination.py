"""Benchmark items in documents, against a plain edit-distance table."""

import random

from marquee.llm.decontamination import closest_part, find_items, normalised


def plain_distance(pattern, text):
    """Least distance between the pattern and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row), row.index(min(row))


def test_closest_part_equals_the_distance_table():
    dice = random.Random(5)
    for _ in range(300):
        pattern = "".join(dice.choices("abc ", k=dice.randint(1, 90)))
        text = "".join(dice.choices("abc ", k=dice.randint(0, 120)))
        assert closest_part(pattern, text) == plain_distance(pattern, text)


def test_finds_edited_items_and_nothing_else(spark):
    # Texts are made up for the test.
    dice = random.Random(8)
    words = ["".join(dice.choices("abdeiklmnorstu", k=dice.randint(2, 9))) for _ in range(400)]
    sentence = lambda n: " ".join(dice.choices(words, k=n))
    items = [(i, sentence(30)) for i in range(12)] + [(12, None), (13, " \n"), (14, "")]
    docs = []
    for i in range(60):
        text = list(items[i % 12][1])
        for _ in range(i // 3):
            text[dice.randrange(len(text))] = dice.choice(["", "x", "yy"])
        docs.append((i, sentence(40) + " \n\t" + "".join(text).upper() + "  " + sentence(20)))
    docs += [(60, None), (61, ""), (62, sentence(3000)), (63, items[0][1] + " " + items[0][1]), (64, items[3][1][:60])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS id", "3 AS distance")
    table = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "7 AS doc_id")
    found = {tuple(r) for r in find_items(frame, table).collect()}
    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            wanted = normalised(wanted or "")
            if text and wanted:
                distance, end = plain_distance(wanted, normalised(text)) if doc != 62 else (99, 0)
                if distance <= len(wanted) // 16:
                    expected.add((doc, item, distance, end))
    assert found == expected and 20 < len(found) < 60
    split = find_items(frame, table, shard_chars=500)
    assert {tuple(r) for r in split.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    full = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_items(docs, items).collect() == find_items(full, items).collect() == []
