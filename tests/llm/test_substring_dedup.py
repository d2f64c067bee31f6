"""Repeated strings, against a dictionary of all windows."""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np

from marquee.llm import substring_dedup
from marquee.llm.substring_dedup import remove_repeated_bytes, repeated_positions


def directly(docs, length):
    texts = {doc: (text or "").encode() for doc, text in docs}
    times = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in texts.items():
        gone = bytearray(len(text) + 1)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(text, gone) if not g)
        spans = sum(a < b for a, b in zip(b"\0" + bytes(gone), gone))
        out[doc] = (len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    return out


def test_repeated_positions_equal_a_count_of_all_strings():
    dice = random.Random(1)
    for _ in range(60):
        data = "".join(dice.choices("ab" if dice.random() < 0.5 else "abcdef", k=dice.randint(5, 300))).encode()
        length = dice.randint(1, 20)
        times = Counter(data[i:i + length] for i in range(len(data) - length + 1))
        found = repeated_positions(np.frombuffer(data + b"\xfe", np.uint8), length)
        for i in range(len(data) - length + 1):
            assert found[i] == (times[data[i:i + length]] > 1)


def test_search_needs_little_memory_with_many_different_bytes():
    data = np.random.default_rng(3).integers(0, 200, 1 << 18, dtype=np.uint8)
    data[-2000:-1000] = data[:1000]
    data[-1] = 254
    tracemalloc.start()
    found = repeated_positions(data, 400)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.flatnonzero(found).tolist() == [*range(601), *range(len(data) - 2000, len(data) - 1399)]
    assert peak < 400 * len(data)


def test_equals_the_dictionary_of_windows(spark, monkeypatch):
    dice = random.Random(2)
    sentence = lambda n: "".join(dice.choices("abcdefgé ß", k=n))
    shared = [sentence(dice.randint(30, 200)) for _ in range(12)]
    docs = [(i, sentence(dice.randint(0, 60)) + "".join(dice.choice(shared)[dice.randint(0, 9):] + sentence(3)
                                                       for _ in range(dice.randint(0, 4)))) for i in range(120)]
    docs += [(200 + i, docs[5][1]) for i in range(30)]
    docs += [(300, None), (301, ""), (302, "x" * 500), (303, "xy" * 200), (304, sentence(20000))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS start", "3 AS spans")
    expected = directly(docs, 40)
    for shard in (1 << 18, 40):  # the small size sends anchors to the search over the cluster
        monkeypatch.setattr(substring_dedup, "_SHARD_BYTES", shard)
        found = {r[0]: (*r[1:5], bytes(r[5])) for r in remove_repeated_bytes(frame, 40).collect()}
        assert found == expected


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
