"""Word n-gram model with Katz backoff: train on a corpus and score documents.

Counts of words and word pairs are discounted by Good-Turing. The probability
of a word after another is the discounted share of the pair, if the pair is in
the model, and otherwise the word's own probability times the backoff weight
of the word before it. The weights are normalised exactly: after every word,
the probabilities of all known words and of one unknown word add up to 1.

Every word and every pair of the training text is in the model. Their values
stay in a distributed table, dealt by hash into groups of a few million at
most; what a document needs from a group travels there as one packed row, and
its sums come back. What makes up a fixed share of all tokens is also sent to every task
and looked up there, which gives the same result without the join; the share
bounds how much that can be, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.language_id import held_out_fold
from marquee.llm.storage import Scratch
from marquee.llm.text_arrays import Words, in_chunks, mix, text_bytes

_END = np.uint64(0x5DEECE66D)  # the end of a document, also the word before its first
_DISCOUNTED = 5  # Good-Turing applies to counts up to here
_CHUNK = 1 << 24
_GROUP = 1 << 21  # training tokens for each group of the rarer words and pairs
_ALONE = 1 << 62  # instead of the second word of a pair: the value is about the first word alone


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, and where each text's tokens start."""
    words = Words([x.lower() for x in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    tokens = np.full(len(owner) + len(texts), _END, np.uint64)
    tokens[np.arange(len(owner)) + owner] = words.hashes()
    return tokens, words.bounds + np.arange(len(texts) + 1)


def discounts(count_of_counts: dict[int, int]) -> list[float]:
    """Katz's factor for counts of 0 to 5, from how many things were seen 1 to 6 times.

    Where the counts do not fit the formula, nothing is discounted.
    """
    n = [count_of_counts.get(c, 0) for c in range(_DISCOUNTED + 2)]
    out = [1.0] * (_DISCOUNTED + 1)
    if n[1]:
        common = (_DISCOUNTED + 1) * n[-1] / n[1]
        for c in range(1, _DISCOUNTED + 1):
            if n[c] and common < 1:
                factor = ((c + 1) * n[c + 1] / (c * n[c]) - common) / (1 - common)
                out[c] = factor if 0 < factor <= 1 else 1.0
    return out


@dataclass
class BackoffModel:
    """What each known word and pair adds to the score of a text of unknown words.

    ``rare`` holds the rarer words and pairs in ``groups`` groups: packed arrays
    of keys, of counts (0 for pairs) and of gains. The arrays hold the frequent ones: ``words`` and ``pairs`` are sorted,
    and a pair is ``first * len(words) + second``, by place in ``words``. The
    other arrays end with a 0 for whatever is not frequent.
    """

    rare: DataFrame
    groups: int
    tokens: int
    vocabulary: int
    unknown: float
    words: np.ndarray
    word_counts: np.ndarray
    word_gains: np.ndarray
    pairs: np.ndarray
    pair_gains: np.ndarray


def _places(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table, -1 if it is not there."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def _word_ids(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token in ``words``, or a negative number made from its hash if it is not there."""
    distinct, back = np.unique(tokens, return_inverse=True)
    place = _places(words, distinct)
    return np.where(place >= 0, place, ~(distinct >> np.uint64(1)).view(np.int64))[back]


def _keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of word ids."""
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64))


def _by_group(keys: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that has keys, and their places in ascending order."""
    group = (keys % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    for places in np.split(order, starts[1:]) if len(keys) else ():
        yield int(group[places[0]]), places


def _top_bytes(values: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` highest bytes of 64-bit numbers."""
    return values.view(np.uint8).reshape(-1, 8)[:, 8 - width:]


def _from_top_bytes(data: bytes, width: int, kind: type) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, 8 - width:] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return values.view(kind).ravel()


def _packed(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of numbers and arrays, each array as its bytes."""
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] if name in ("group", "chunk") else r[i].tobytes() for r in rows],
                  pa.int64() if name in ("group", "chunk") else pa.binary()) for i, name in enumerate(names)], names)


# Within a group 6 bytes tell keys apart. Gains lie within 128 of 0 and take 5 bytes, right to 1e-9.
_KEY_BYTES, _GAIN_BYTES, _GAIN_UNIT = 6, 5, 2.0 ** 56
_VALUES, _QUESTIONS = ["group", "keys", "counts", "gains"], ["group", "chunk", "ids", "starts", "keys", "sums"]
_SUMS = "id long, n_tokens long, n_known long, base_score double, score double"


def _answer(asked: pa.Table, known: pa.Table) -> pa.Table:
    """For each chunk of documents, sums over the words and pairs of one group; sums that a row brings along are passed on."""
    keys, counts, gains = (b"".join(known[name].to_pylist()) for name in _VALUES[1:])
    keys = _from_top_bytes(keys, _KEY_BYTES, np.uint64)
    order = np.argsort(keys)
    keys, counts = keys[order], np.append(np.frombuffer(counts, np.int64)[order], 0)
    gains = np.append(_from_top_bytes(gains, _GAIN_BYTES, np.int64)[order] / _GAIN_UNIT, 0)
    answers = []
    for row in asked.to_pylist():
        sums = np.frombuffer(row["sums"])
        if row["keys"]:
            place = _places(keys, _from_top_bytes(row["keys"], _KEY_BYTES, np.uint64))
            n, starts = counts[place], np.frombuffer(row["starts"], np.int32)
            each = (np.zeros(len(n)), n > 0, np.log10(2 * n + 1), gains[place])
            sums = np.stack([np.add.reduceat(x.astype(float), starts) for x in each])
        answers.append((row["chunk"], np.frombuffer(row["ids"], np.int64), sums))
    return pa.Table.from_batches([_packed(answers, ["chunk", "ids", "sums"])])


def _add_up(answers: pa.Table) -> pa.Table:
    """Totals per document from all answers to one chunk."""
    ids, back = np.unique(np.frombuffer(b"".join(answers["ids"].to_pylist()), np.int64), return_inverse=True)
    sums = np.concatenate([np.frombuffer(x).reshape(4, -1) for x in answers["sums"].to_pylist()], axis=1)
    tokens, seen, base, score = (np.bincount(back, x) for x in sums)
    return pa.table([ids, tokens.astype(np.int64), seen.astype(np.int64), base, score],
                    names=[x.split()[0] for x in _SUMS.split(", ")])


def _with_word(pairs: DataFrame, side: str, frequent: DataFrame, rare: DataFrame) -> DataFrame:
    """Pairs with the columns of their first or second word.

    Most pairs have a frequent word. The table of these has a bounded size and
    goes to every task, so that only pairs with a rare word are shuffled.
    """
    often = F.col(side) >= 0
    return (pairs.where(often).join(F.broadcast(frequent.withColumnRenamed("word", side)), side)
            .unionByName(pairs.where(~often).join(rare.withColumnRenamed("word", side).hint("shuffle_hash"), side)))


def train(docs: DataFrame, scratch: Scratch, text: str = "text", min_share: float = 5e-7) -> BackoffModel:
    """Count the words and pairs of whole documents.

    Words and pairs that make up at least ``min_share`` of all tokens are sent
    to every task, at most 1 / ``min_share`` of each. The share changes how
    scores are computed, not what they are.
    """
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _CHUNK):
            word, n = np.unique(_tokens(text_bytes(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    texts = docs.select(F.col(text).alias("text"))
    counts = scratch.save(texts.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")),
                          "words")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def discounted(table: DataFrame) -> Column:
        seen = {r[0]: r[1] for r in table.where(F.col("n") <= _DISCOUNTED + 1).groupBy("n").count().collect()}
        few = F.element_at(F.array(*map(F.lit, discounts(seen)[1:])), F.col("n").cast("int"))
        return F.when(F.col("n") <= _DISCOUNTED, few).otherwise(1.0) * F.col("n")

    own = discounted(counts) / (total + 0.5)
    unknown = 1 - (counts.agg(F.sum(own)).first()[0] or 0.0)
    often = F.col("n") >= min_share * total
    words = np.sort(counts.where(often).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _word_ids(shared.value, batch.column("word").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(ids), batch.column("n"), batch.column("own")], ["word", "n", "own"])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _CHUNK):
            second = _word_ids(shared.value, _tokens(text_bytes(batch.column("text")))[0])
            first = np.roll(second, 1)
            _, at, n = np.unique(_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(first[at]), pa.array(second[at]), pa.array(n)], ["first", "second", "n"])

    numbered = counts.select("word", "n", own.alias("own")).mapInArrow(number, "word long, n long, own double")
    frequent = scratch.save(numbered.where("word >= 0"), "frequent-words")
    rare = scratch.save(numbered.where("word < 0"), "rare-words")
    pairs = scratch.save(texts.mapInArrow(count_pairs, "first long, second long, n long")
                         .groupBy("first", "second").agg(F.sum("n").alias("n")), "pairs")
    held = pairs.withColumn("held", discounted(pairs))

    followed = scratch.save(
        _with_word(held, "second", frequent.select("word", "own"), rare.select("word", "own"))
        .groupBy(F.col("first").alias("word")).agg(F.sum("held").alias("held"), F.sum("own").alias("covered")), "followed")
    weight = F.log10((1 - F.col("held") / (F.col("n") + 0.5)) / (1 - F.col("covered")))
    frequent, rare = (scratch.save(table.join(followed, "word").select("word", "n", "own", weight.alias("weight")), name)
                      for table, name in ((frequent, "frequent-weights"), (rare, "rare-weights")))
    scratch.release("words", "frequent-words", "rare-words", "followed")

    def pair_gains(chosen: DataFrame) -> DataFrame:
        """A pair's own score takes the place of the first word's weight and the second word's score."""
        second = _with_word(chosen, "second", *(x.select("word", "own") for x in (frequent, rare)))
        both = _with_word(second, "first", *(x.select("word", F.col("n").alias("times"), "weight") for x in (frequent, rare)))
        return both.select("first", "second",
                           (F.log10(F.col("held") / (F.col("times") + 0.5) / F.col("own")) - F.col("weight")).alias("gain"))

    word_gain = (F.log10(F.col("own") / unknown) + F.col("weight")).alias("gain")
    word_table = frequent.select("word", "n", word_gain).toPandas().sort_values("word")
    pair_table = pair_gains(held.where(often)).select(
        (F.col("first") * len(words) + F.col("second")).alias("pair"), "gain").toPandas().sort_values("pair")
    alone = rare.select(F.col("word").alias("first"), F.lit(_ALONE).alias("second"), "n", word_gain)
    values = alone.unionByName(pair_gains(held.where(~often)).withColumn("n", F.lit(0).cast("long")))
    groups = total // _GROUP + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                size += batch.num_rows
            if waiting and (batch is None or size >= _GROUP):
                first, second, n, gain = (np.concatenate([x.column(i).to_numpy() for x in waiting]) for i in range(4))
                keys = _keys(first, second)
                short, gain = _top_bytes(keys, _KEY_BYTES), _top_bytes(np.rint(gain * _GAIN_UNIT).astype(np.int64), _GAIN_BYTES)
                yield _packed([(g, short[at], n[at], gain[at]) for g, at in _by_group(keys, groups)], _VALUES)
                waiting, size = [], 0

    values = scratch.save(values.select("first", "second", "n", "gain").mapInArrow(
        pack, "group long, keys binary, counts binary, gains binary"), "gains")
    scratch.release("pairs", "frequent-weights", "rare-weights")
    return BackoffModel(values, groups, total, vocabulary, unknown, words, np.append(word_table["n"].to_numpy(np.int64), 0),
                        np.append(word_table["gain"].to_numpy(float), 0), pair_table["pair"].to_numpy(np.int64),
                        np.append(pair_table["gain"].to_numpy(float), 0))


def score(docs: DataFrame, model: BackoffModel, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """log10 probability of every document under the model and under smoothed word counts.

    Returns the id, ``n_tokens`` (words and the end), ``n_known`` (those that
    training saw), ``base_score`` (add-half word counts) and ``score``. A null
    text is empty and has only its end. Ids are unique integers.
    """
    rare, local = model.rare, replace(model, rare=None)
    shared = docs.sparkSession.sparkContext.broadcast(local)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        new_base, new_score = np.log10(0.5 / (model.tokens + 0.5 * (model.vocabulary + 1))), np.log10(model.unknown)
        for batch in in_chunks(batches, "text", _CHUNK):
            tokens, starts = _tokens(text_bytes(batch.column("text")))
            word = _word_ids(model.words, tokens)
            before, often = np.roll(word, 1), word >= 0
            pair = _places(model.pairs, np.where(often & (before >= 0), before * len(model.words) + word, -1))
            place = np.where(often, word, -1)
            ids = batch.column("id").to_numpy()
            own = [np.diff(starts), often, new_base + np.log10(2 * model.word_counts[place] + 1),
                   new_score + model.word_gains[place] + model.pair_gains[pair]]
            own[1:] = [np.add.reduceat(x.astype(float), starts[:-1]) for x in own[1:]]
            none = np.zeros(0)
            chunk = int(ids[0])
            rows = [(chunk % model.groups, chunk, ids, none, none, np.stack(own).astype(float))]
            (new,), (apart,) = np.nonzero(~often), np.nonzero(pair < 0)
            at = np.concatenate([new, apart])
            order = np.argsort(at, kind="stable")
            keys = np.concatenate([_keys(word[new], np.full(len(new), _ALONE)), _keys(before[apart], word[apart])])[order]
            owner = np.searchsorted(starts, at[order], "right") - 1
            short = _top_bytes(keys, _KEY_BYTES)
            for group, places in _by_group(keys, model.groups):
                firsts = np.flatnonzero(np.diff(owner[places], prepend=-1))
                rows.append((group, chunk, ids[owner[places[firsts]]], firsts.astype(np.int32), short[places], none))
            yield _packed(rows, _QUESTIONS)

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    asked = source.mapInArrow(add, "group long, chunk long, ids binary, starts binary, keys binary, sums binary")
    answers = asked.groupBy("group").cogroup(rare.groupBy("group")).applyInArrow(_answer, "chunk long, ids binary, sums binary")
    return answers.groupBy("chunk").applyInArrow(_add_up, _SUMS).withColumnRenamed("id", id_col)


def score_documents(documents: DataFrame, min_share: float = 5e-7) -> DataFrame:
    """Train on four fifths of the documents and score all of them.

    ``held_out`` marks the fifth that training never saw; ``train_tokens`` is
    the number of tokens it did see.
    """
    scratch = Scratch(documents.sparkSession, "ngrams", free_shuffles=True)
    model = train(documents.where(held_out_fold() != 1), scratch, min_share=min_share)
    return score(documents, model).select(
        "doc_id", (held_out_fold() == 1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
