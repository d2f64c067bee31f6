"""Find windows of text that occur more than once, without comparing all windows.

A window is a fixed number of consecutive bytes or words. Inside each window
the run of ``gram`` units with the smallest hash is its anchor. Consecutive
windows with the same anchor form a piece. Equal windows have the same anchor
at the same place, so only pieces whose anchor occurs elsewhere need a closer
look, and pieces with equal content are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import (
    BYTE_VALUES, Words, in_chunks, mix, segment_hashes, sliding_argmin, text_bytes, window_hashes,
)

_BLOCK = 1 << 19


def sequences(texts: list[bytes], by_words: bool, window: int) -> Iterator[tuple]:
    """Units of the texts as hashes: values, first and end of each sequence, its text and its place there.

    Long texts come in blocks that overlap by a window less one unit.
    """
    if by_words:
        words = Words(texts)
        yield words.hashes(), words.bounds[:-1], words.bounds[1:], np.arange(len(texts)), np.zeros(len(texts), np.int64)
        return
    held: list[tuple[int, int, bytes]] = []
    total = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - window + 1), _BLOCK):
            block = text[at:at + _BLOCK + window - 1]
            if total + len(block) > 2 * _BLOCK and held:
                yield _joined(held)
                held, total = [], 0
            held.append((i, at, block))
            total += len(block)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple:
    sizes = np.array([len(block) for *_, block in held])
    ends = np.cumsum(sizes)
    values = BYTE_VALUES[np.frombuffer(b"".join([block for *_, block in held]), np.uint8)]
    return values, ends - sizes, ends, np.array([i for i, *_ in held]), np.array([at for _, at, _ in held])


def pieces(docs: DataFrame, by_words: bool, window: int, gram: int) -> DataFrame:
    """Pieces of every document (id, text): start, number of windows, anchor and content hash."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _BLOCK):
            for values, first, end, text, place in sequences(text_bytes(batch.column("text")), by_words, window):
                grams = window_hashes(values, gram)
                anchor = sliding_argmin(grams, window - gram + 1)
                owner = np.repeat(np.arange(len(first)), np.maximum(end - first - window + 1, 0))
                counts = np.bincount(owner, minlength=len(first))
                starts = np.arange(len(owner)) + np.repeat(first - np.cumsum(counts) + counts, counts)
                if not len(starts):
                    continue
                (new,) = np.nonzero((np.diff(anchor[starts], prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
                number = np.diff(np.append(new, len(starts)))
                start, owner = starts[new], owner[new]
                content = segment_hashes(values, start, start + number + window - 1)
                content = mix(content + mix((anchor[start] - start).astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text[owner])), pa.array(start - first[owner] + place[owner]),
                     pa.array(number), pa.array(grams[anchor[start]].view(np.int64)), pa.array(content.view(np.int64))],
                    ["id", "start", "n", "anchor", "content"])

    return docs.mapInArrow(cut, "id long, start long, n long, anchor long, content long")


def piece_texts(docs: DataFrame, wanted: DataFrame, by_words: bool, window: int) -> DataFrame:
    """Text of the pieces (id, start, n, piece) in ``wanted``, words joined by single spaces."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _BLOCK):
            texts, keys, out = text_bytes(batch.column("text")), [], []
            for text, found in zip(texts, batch.column("pieces").to_pylist()):
                units = text.split() if by_words else text
                for piece in found:
                    part = units[piece["start"]:piece["start"] + piece["n"] + window - 1]
                    keys.append(piece["piece"])
                    out.append(b" ".join(part) if by_words else part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k["anchor"] for k in keys], pa.int64()), pa.array([k["content"] for k in keys], pa.int64()),
                 pa.array([k["first"] for k in keys], pa.int64()), pa.array(out, pa.binary())],
                ["anchor", "content", "first", "text"])

    by_doc = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "n", "piece")).alias("pieces"))
    return docs.join(by_doc, "id").mapInArrow(read, "anchor long, content long, first long, text binary")


def window_table(texts: DataFrame, by_words: bool, window: int) -> DataFrame:
    """Every window of the pieces in ``texts``: piece, place in it, hash and the piece's first document."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _BLOCK):
            for values, first, end, text, place in sequences(text_bytes(batch.column("text")), by_words, window):
                counts = np.maximum(end - first - window + 1, 0)
                owner = np.repeat(np.arange(len(first)), counts)
                within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                found = window_hashes(values, window)[within + first[owner]]
                rows = batch.select(["anchor", "content", "first"]).take(pa.array(text[owner]))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(within + place[owner]), pa.array(found.view(np.int64))],
                    ["anchor", "content", "first", "at", "hash"])

    return texts.mapInArrow(hashes, "anchor long, content long, first long, at long, hash long")
