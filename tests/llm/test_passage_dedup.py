"""Repeated passages, against a dictionary of all windows of words."""

import hashlib
import random

from marquee.llm.passage_dedup import remove_repeated_passages


def directly(docs, window):
    words = {doc: (text or "").encode().split() for doc, text in docs}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(tuple(words[doc][i:i + window]), doc)
    out = {}
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i:i + window])] < doc:
                gone.update(range(i, i + window))
        rest = b" ".join(w for i, w in enumerate(own) if i not in gone)
        out[doc] = (len(own), len(gone), hashlib.sha256(rest).hexdigest(), rest.decode())
    return out


def test_equals_the_dictionary_of_windows(spark):
    dice = random.Random(4)
    words = ["a", "b", "é", "the", "of x", " ", "word", "Word", "end."]
    sentence = lambda n: dice.choices(words, k=n)
    shared = [sentence(dice.randint(8, 40)) for _ in range(10)]
    docs = []
    for i in range(150):
        parts = [sentence(dice.randint(0, 12))]
        for _ in range(dice.randint(0, 4)):
            parts += [dice.choice(shared)[dice.randint(0, 5):], sentence(2)]
        docs.append((i, dice.choice([" ", "\n", " \t"]).join(w for part in parts for w in part)))
    docs += [(200 + i, docs[5][1]) for i in range(30)]
    docs += [(300, None), (301, " \n"), (302, "x " * 300), (303, "x " * 200), (304, " ".join(sentence(20000)))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS start", "3 AS found")
    expected = directly(docs, 9)
    assert {r[0]: tuple(r[1:]) for r in remove_repeated_passages(frame, 9).collect()} == expected


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
