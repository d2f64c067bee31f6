"""Every stage of the corpus pipeline, and all of them in a row."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as CP

SCHEMA = "doc_id long, text string, lang string"


def test_missing_languages_are_filled_in(spark):
    docs = [(i, "kalo mitu loka tumi", "xa") if i % 2 else (i, "schein ungver einsch", "xb") for i in range(20)]
    docs += [(30, "loka kalo", None), (31, "verein ungein", None), (32, "1 + 2", None), (33, None, "xa")]
    found = {r.doc_id: r.lang for r in CP.keep_known_languages(spark, spark.createDataFrame(docs, SCHEMA), "").collect()}
    assert found == {i: lang for i, _, lang in docs[:20]} | {30: "xa", 31: "xb"}


def test_texts_stay_when_no_document_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, None), (4, "é", None)], SCHEMA)
    assert {r.doc_id for r in CP.keep_known_languages(spark, docs, "").collect()} == {1, 4}


@pytest.fixture
def corpus(spark, tmp_path):
    """Invented documents: clean ones, a copied paragraph, a near copy, a leaked benchmark item and junk."""
    dice = random.Random(8)
    word = lambda: "".join(dice.choices("abcdefghijklmnop", k=7))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = {i: text(120) for i in range(10)}
    paragraph, item = text(60), text(15)
    docs = clean | {20: f"{text(30)}\n{paragraph}", 21: f"{text(30)}\n{paragraph}", 22: paragraph,
                    30: f"{clean[3]} end", 40: f"{text(50)} {item} {text(50)}", 50: "12 34", 51: None, 52: ""}
    rows = [(i, t, "xx", "web", len(t or ""), "p", 1, 2, "t") for i, t in docs.items()]
    frame = spark.createDataFrame(rows, SCHEMA + ", source string, n_chars long, lang_pred string, removed_lines int, _n int, _text string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return docs, frame, str(tmp_path)


def test_each_stage_decides_on_its_own_input(spark, corpus):
    docs, frame, folder = corpus
    ids = lambda found: {r.doc_id for r in found.select("doc_id").collect()}
    assert ids(CP.keep_known_languages(spark, frame, folder)) == set(docs) - {50, 51, 52}
    cut = {r.doc_id: r.text for r in CP.drop_repeated_lines(spark, frame, folder).collect()}
    assert set(cut) == set(docs) - {22} and cut[20] == docs[20] and cut[21] == docs[21].split("\n")[0]
    assert ids(CP.keep_one_of_each_group(spark, frame, folder)) == set(docs) - {30}
    assert ids(CP.drop_benchmark_leaks(spark, frame, folder)) == set(docs) - {40}
    for _, stage in CP.STAGES[:-1]:
        assert {"doc_id", "text", "lang", "source", "n_chars"} <= set(stage(spark, frame, folder).columns)
    assert ids(CP.drop_repeated_lines(spark, frame.select("doc_id", "text"), folder)) == set(docs) - {22}


def test_the_whole_pipeline(spark, corpus):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    docs, _, tables = corpus
    placed = {r.doc_id: r for r in CP.run(spark, tables).collect()}
    assert set(placed) == {*range(10), 20, 21}
    tokenizer = Tokenizer.from_file(CP.tokenizer_file())
    for i, row in placed.items():
        text = docs[i].split("\n")[0] if i == 21 else docs[i]
        assert row.length == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
