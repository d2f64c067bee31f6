"""The backoff model against dictionaries, and its probabilities against 1."""

import math
import random
import zlib
from collections import Counter

import pytest

from marquee.llm import ngram_model
from marquee.llm.ngram_model import discounts, score_documents

END = "</s>"


def directly(docs):
    tokens = {doc: [*(text or "").lower().split(), END] for doc, text in docs}
    training = [t for doc, t in tokens.items() if zlib.crc32(str(doc).encode()) % 5 != 1]
    words = Counter(w for t in training for w in t)
    total = sum(words.values())
    pairs = Counter(p for t in training for p in zip([END, *t], t))
    word_factor, pair_factor = discounts(Counter(words.values())), discounts(Counter(pairs.values()))
    factor = lambda factors, n: factors[n] if n <= 5 else 1.0
    single = {w: factor(word_factor, n) * n / (total + 0.5) for w, n in words.items()}
    unknown = 1 - sum(single.values())
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = factor(pair_factor, n) * n / (words[a] + 0.5)
    weight = {a: (1 - sum(x.values())) / (1 - sum(single[b] for b in x)) for a, x in after.items()}

    def probability(a, b):
        return after[a][b] if b in after.get(a, ()) else weight.get(a, 1.0) * single.get(b, unknown)

    for a in [*list(words)[:40], "never seen"]:
        assert sum(probability(a, b) for b in [*words, "also never seen"]) == pytest.approx(1)
    base = lambda w: math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1)))
    return {doc: (zlib.crc32(str(doc).encode()) % 5 == 1, len(t), sum(w in words for w in t), total,
                  pytest.approx(sum(map(base, t))),
                  pytest.approx(sum(math.log10(probability(a, b)) for a, b in zip([END, *t], t))))
            for doc, t in tokens.items()}


@pytest.mark.parametrize("min_share, group", [(1e-9, 1 << 21), (2e-3, 1 << 21), (0.9, 1 << 21), (2e-3, 300), (0.9, 7)])
def test_equals_the_dictionaries_whatever_is_sent_to_tasks_or_grouped(spark, monkeypatch, min_share, group):
    monkeypatch.setattr(ngram_model, "_GROUP", group)
    dice = random.Random(6)
    words = ["".join(dice.choices("abcDE", k=dice.randint(1, 5))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(dice.choices(words, weights, k=dice.randint(0, 80)))) for i in range(200)]
    docs += [(300, None), (301, ""), (302, "new words only"), (303, "a " * 5000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "'w' AS word", "2 AS n")
    assert {r[0]: tuple(r[1:]) for r in score_documents(frame, min_share).collect()} == directly(docs)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
