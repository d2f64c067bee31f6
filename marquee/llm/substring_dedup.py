"""Delete every byte of a long string that occurs more than once.

Text that may repeat is found by its anchors (see ``passages``) and dealt to
shards, each small enough for one task. A shard sorts its suffixes, takes
their Burrows-Wheeler transform and derives common prefixes from it by
increasing length: starting from the empty string, intervals of suffixes are
extended backwards, breadth first, and each new interval border is a common
prefix of the present length. The search stops at the minimum length. Borders
that it has not reached by then separate suffixes that share at least that
much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.passages import piece_texts, pieces, window_table
from marquee.llm.storage import Scratch
from marquee.llm.text_arrays import in_chunks, text_bytes

_SEPARATOR, _END = b"\xff", b"\xfe"  # neither occurs in UTF-8
_SHARD_BYTES = 1 << 18
_STEP, _ROWS = 128, 1 << 12
_RUNS = "array<struct<from: long, to: long>>"


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by their first ``length`` bytes or more, by prefix doubling."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(data), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + len(data)]
    width = 8
    while True:
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)]).astype(np.uint64)
        if width >= length or new[-1] == len(data) - 1:
            return order
        rank = np.zeros(len(data) + width, np.uint64)
        rank[order] = new + np.uint64(1)
        key = rank[:len(data)] << np.uint64(32) | rank[width:]
        width *= 2


class _Transform:
    """A Burrows-Wheeler transform in which intervals of suffixes are extended backwards.

    The place of a border after extension by a byte is kept as two parts: one
    for every ``_STEP`` borders, and a one-byte count from there to each border.
    """

    def __init__(self, before: np.ndarray):
        totals = np.bincount(before, minlength=256)
        (alphabet,) = np.nonzero(totals)
        code = np.zeros(256, np.uint8)
        code[alphabet] = np.arange(len(alphabet))
        blocks = len(before) // _STEP + 1
        near = np.zeros((blocks * _STEP + 1, len(alphabet)), np.uint8)
        near[np.arange(1, len(before) + 1), code[before]] = 1
        near = near[:-1].reshape(blocks, _STEP, -1)
        sums = np.zeros((blocks, len(alphabet)), np.int32)
        for block in range(0, blocks, 256):
            part = near[block:block + 256]
            np.cumsum(part, 1, np.uint8, out=part)
            sums[block:block + 256] = part[:, -1]
        self._near = near.reshape(blocks * _STEP, -1)
        self._far = np.cumsum(sums, 0, np.int32) - sums + (np.cumsum(totals) - totals)[alphabet].astype(np.int32)
        self._next = np.empty(len(before), np.int64)  # place of each suffix after extension by the byte before it
        self._next[np.argsort(before, kind="stable")] = np.arange(len(before))

    def _places(self, borders: np.ndarray) -> np.ndarray:
        return self._far[borders // _STEP] + self._near[borders]

    def extended(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every interval that a byte before the suffixes in ``low:high`` leads to."""
        single = high - low == 1
        starts = [self._next[low[single]]]
        ends = [starts[0] + 1]
        low, high = low[~single], high[~single]
        for at in range(0, len(low), _ROWS):
            first, last = self._places(low[at:at + _ROWS]), self._places(high[at:at + _ROWS])
            found = last > first
            starts.append(first[found])
            ends.append(last[found])
        return np.concatenate(starts), np.concatenate(ends)


def repeated_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each position also starts elsewhere.

    ``data`` ends with a byte that occurs only there.
    """
    order = suffix_order(data, length)
    transform = _Transform(data[order - 1])
    apart = np.zeros(len(data) + 1, bool)  # borders of suffixes with a shorter common prefix
    apart[[0, -1]] = True
    low, high = np.array([0]), np.array([len(data)])
    for _ in range(length):
        low, high = transform.extended(low, high)
        fresh = ~apart[high]
        low, high = low[fresh], high[fresh]
        if not len(high):
            break
        apart[high] = True
    repeated = np.zeros(len(data), bool)
    repeated[order] = ~(apart[:-1] & apart[1:])
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]))).reshape(-1, 2)
    return [{"from": a, "to": b} for a, b in edges.tolist()]


def _search_shards(texts: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in each piece; pieces of one anchor always meet in one shard."""
    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()),
                        ("runs", pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))])

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(_SEPARATOR.join([text for *_, text in rows]) + _SEPARATOR + _END, np.uint8)
        repeated, at, out = repeated_positions(data, length), 0, []
        for anchor, content, text in rows:
            out.append({"anchor": anchor, "content": content, "runs": _runs(repeated[at:at + len(text) - length + 1])})
            at += len(text) + 1
        return pa.RecordBatch.from_pylist(out, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > _SHARD_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)

    return (texts.select("anchor", "content", "text").repartition("anchor").sortWithinPartitions("anchor", "content")
            .mapInArrow(search, f"anchor long, content long, runs {_RUNS}"))


def remove_repeated_bytes(docs: DataFrame, length: int = 400, text: str = "text", id_col: str = "doc_id",
                          with_kept: bool = True) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts anywhere else.

    All copies go, the first one too. Texts are UTF-8 bytes (null: empty) and
    strings lie within one document; copies in the same document count, also
    if they overlap. Strings are judged on the input. Returns the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` of the remaining bytes and, ``with_kept``, those bytes: a
    cut may fall within a character. Ids are unique integers.

    An anchor with more pieces than a shard can take is solved by counting the
    hashes of its windows over the cluster instead, with the same result.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    found = scratch.save(pieces(source, False, length, max(1, length * 2 // 5)), "pieces")
    anchors = scratch.save(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    matched = scratch.save(found.join(anchors, "anchor", "left_semi"), "matched")
    scratch.release("pieces", "anchors")

    contents = scratch.save(matched.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "start", "n")).alias("place"), F.count("*").alias("copies")), "contents")
    several = scratch.save(contents.groupBy("anchor").agg(F.count("*").alias("members"), F.min("copies").alias("least"))
                           .where("members > 1 AND least = 1").drop("least"), "several")
    wanted = contents.join(several, "anchor").select(
        "place.*", F.struct("anchor", "content", F.col("members").alias("first")).alias("piece"))
    texts = scratch.save(piece_texts(source, wanted, False, length), "texts")

    most = 2 * _SHARD_BYTES // length
    windows = scratch.save(window_table(texts.where(F.col("first") > most), False, length), "windows")
    twice = scratch.save(windows.groupBy("hash").count().where("count > 1").select("hash"), "twice")
    crowded = (windows.join(twice, "hash", "left_semi").groupBy("anchor", "content")
               .agg(F.collect_list(F.struct(F.col("at").alias("from"), (F.col("at") + 1).alias("to"))).alias("runs")))
    partly = scratch.save(_search_shards(texts.where(F.col("first") <= most), length).unionByName(crowded), "partly")
    scratch.release("windows", "twice", "texts", "several")

    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("place.n").alias("to")))
    runs = scratch.save(contents.join(partly, ["anchor", "content"], "left")
                        .select("anchor", "content", F.when(F.col("copies") > 1, whole).otherwise(F.col("runs")).alias("runs"))
                        .where(F.size("runs") > 0), "runs")
    spans = scratch.save(
        matched.join(runs, ["anchor", "content"]).select("id", "start", F.explode("runs").alias("run"))
        .groupBy("id").agg(F.collect_list(F.struct((F.col("start") + F.col("run.from")).alias("from"),
                                                   (F.col("start") + F.col("run.to") + length - 1).alias("to"))).alias("spans")),
        "spans")
    scratch.release("matched", "contents", "partly", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", 1 << 22):
            rows, kept = [], []
            for value, found in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                rest, at, runs, removed = [], 0, 0, 0
                for start, end in sorted((s["from"], s["to"]) for s in found or ()):
                    if start > at or not runs:
                        rest.append(value[at:start])
                        runs, at = runs + 1, start
                    removed += max(0, end - at)
                    at = max(at, end)
                rest.append(value[at:])
                kept.append(b"".join(rest))
                rows.append((len(value), removed, runs, hashlib.sha256(kept[-1]).hexdigest()))
            columns = [pa.array(x) for x in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *columns, *[pa.array(kept, pa.binary())] * with_kept],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_kept])

    out = source.join(spans, "id", "left").mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_kept)
    return out.withColumnRenamed("id", id_col)
