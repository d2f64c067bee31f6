"""Packed sequences against the tokenizer itself, and every piece in its place."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import WordTokenizer, best_two_fit, pack, token_pieces, training_sequences


def test_no_sequence_overflows_and_few_are_needed():
    dice = np.random.default_rng(4)
    for lengths in (dice.integers(1, 101, 5000), dice.integers(40, 70, 999), np.array([100, 1, 99, 50, 50, 51]), np.zeros(0, int)):
        sequence, offset = best_two_fit(lengths, 100)
        used = np.zeros((len(lengths) + 1, 100), int)
        for s, o, n in zip(sequence, offset, lengths):
            used[s, o:o + n] += 1
            assert o + n <= 100
        assert used.max(initial=0) <= 1
        assert all(row[:row.sum()].all() for row in used)  # no gap before the end
    sequence, _ = best_two_fit(np.array([60, 38, 20, 20, 62, 40, 40, 20]), 100)
    assert len(set(sequence)) == 3


@pytest.fixture
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_round_trip(spark, tokenizer_file):
    dice = random.Random(2)
    words = ["The", "the", "naïve", "end.", "wait...", "it's", "IT'S", "12,5", "ÉTÉ!", "á", "<|endoftext|>", "<|ENDOFTEXT|>", "　x", "?!", "T\u0308A", "H\u0331", "e\u0301.", "\u0130!", "\u0958."]
    docs = [(i, dice.choice([" ", "\n", "\t "]).join(dice.choices(words, k=dice.randint(0, 90)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "word " * 700)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS length")
    pieces = token_pieces(frame, tokenizer_file, 64, with_ids=True).cache()
    placed = pack(pieces, 64, pieces_per_task=40).cache()
    sequences = {r.sequence_id: r.ids for r in training_sequences(placed, pieces).collect()}
    found = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = sequences[r.sequence_id][r.offset:r.offset + r.length]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r.ids_crc32 and r.start == len(found.get(r.doc_id, []))
        found.setdefault(r.doc_id, []).extend(ids)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert found == {doc: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for doc, text in docs}
    assert sum(map(len, sequences.values())) == sum(map(len, found.values())) and max(map(len, sequences.values())) <= 64


def test_slices_of_a_batch(tokenizer_file):
    texts = [f"Größe{i} don't STOP###, ¡olé{i % 7}!" * (i % 5) for i in range(3000)] + [None]
    words, tokenizer = WordTokenizer(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for start in (0, 1000, 2000):
        part = pa.array(texts).slice(start, 1001)
        expected = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in part.to_pylist()]
        assert [np.frombuffer(x, "<u4").tolist() for x in words.encode(part)] == expected


def test_empty_table(spark, tokenizer_file):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file)).collect() == []
