"""Languages of made-up texts with known labels."""

import random

from marquee.llm.language_id import identify, predict_documents, train

SYLLABLES = {"xa": ["ka", "lo", "mi", "tu"], "xb": ["sch", "ein", "ung", "ver"], "xg": ["αβ", "γε", "δο", "κι"]}


def text(dice, language, n):
    return " ".join("".join(dice.choices(SYLLABLES[language], k=dice.randint(1, 4))) for _ in range(n))


def test_held_out_documents_and_odd_rows(spark):
    dice = random.Random(11)
    docs = [(i, text(dice, lang, dice.randint(5, 60)), lang) for i, lang in enumerate(dice.choices(list(SYLLABLES), k=400))]
    odd = [(900, None, "xa"), (901, "", "xa"), (902, "12 + 7 = 19!", None), (903, text(dice, "xb", 30000), None)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, lang string").selectExpr("*", "1 AS id", "2 AS score")
    found = {r.doc_id: r for r in predict_documents(frame).collect()}
    assert len(found) == len(docs) + len(odd)
    held_out = [d for d in docs if found[d[0]].held_out]
    assert len(held_out) > 40 and sum(found[i].lang_pred == lang for i, _, lang in held_out) >= 0.98 * len(held_out)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in found.values()) and found[900].score == 0 and found[900].spans == []


def test_spans_of_mixed_text(spark):
    dice = random.Random(12)
    docs = [(i, text(dice, lang, 40), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    model = train(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    mixed = " ".join([text(dice, "xa", 20), text(dice, "xb", 30), text(dice, "xg", 10)])
    row = identify(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first()
    assert [tuple(s) for s in row.spans] == [("xa", 0, 20), ("xb", 20, 30), ("xg", 50, 10)]


def test_without_labels_or_rows(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert predict_documents(frame).first().lang_pred == "und"
    assert predict_documents(frame.where("doc_id > 1")).collect() == []
