"""Delete long passages of words from every document but the first that has them.

Recurring passages are confirmed over the whole corpus first (see
``passages``): every window of words that two documents share, and the
smallest id that has it. The documents then stream through the tasks in
shards. Each shard's passages are compiled into an Aho-Corasick automaton,
which finds all their occurrences in the shard's documents in one pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.passages import piece_texts, pieces, window_table
from marquee.llm.storage import Scratch
from marquee.llm.text_arrays import in_chunks, text_bytes

_SHARD_BYTES = 1 << 22


def _passages(found: list[dict], words: list[str], window: int) -> Iterator[tuple[str, int, int]]:
    """Text, number of words and first document of each passage; windows side by side with one first document are one."""
    merged: list[list[int]] = []
    for run in sorted(found, key=lambda r: r["from"]):
        if merged and merged[-1][1] == run["from"] and merged[-1][2] == run["first"]:
            merged[-1][1] = run["to"]
        else:
            merged.append([run["from"], run["to"], run["first"]])
    for start, end, first in merged:
        part = words[start:end + window - 1]
        yield f" {' '.join(part)} ", len(part), first


def _covered(text: str, doc: int, automaton: ahocorasick.Automaton, n_words: int) -> np.ndarray:
    """Words inside a passage that an earlier document has; ``text`` has a space around each word."""
    edges = np.zeros(n_words + 1, np.int64)
    hits = [(end, size) for end, (size, first) in automaton.iter(text) if first < doc]
    if hits:
        ends, sizes = np.array(hits).T
        spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 0x20)
        last = np.searchsorted(spaces, ends)
        np.add.at(edges, last - sizes, 1)
        np.add.at(edges, last, -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, window: int = 50, text: str = "text", id_col: str = "doc_id",
                             with_kept: bool = True) -> DataFrame:
    """Remove each word in a run of ``window`` words that a document with a smaller id has too.

    Words are what stands between ASCII white space, unchanged; a null text
    has none. Runs are judged on the input, and repeats within one document
    stay. Returns the id, ``n_words``, ``n_removed``, ``kept_sha256`` of the
    kept words joined by single spaces and, ``with_kept``, that text. Ids are
    unique integers.
    """
    scratch = Scratch(docs.sparkSession, "passage-dedup")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    found = scratch.save(pieces(source, True, window, max(1, window // 3)), "pieces")
    anchors = scratch.save(found.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
                           .where("a != b").select("anchor"), "anchors")
    matched = scratch.save(found.join(anchors, "anchor", "left_semi"), "matched")
    scratch.release("pieces", "anchors")

    contents = scratch.save(matched.groupBy("anchor", "content")
                            .agg(F.min(F.struct("id", "start", "n")).alias("place")), "contents")
    several = scratch.save(contents.groupBy("anchor").count().where("count > 1").select("anchor"), "several")
    mixed = scratch.save(contents.join(several, "anchor", "left_semi").select(
        "place.*", F.struct("anchor", "content", F.col("place.id").alias("first")).alias("piece")), "mixed")
    windows = scratch.save(window_table(piece_texts(source, mixed, True, window), True, window), "windows")
    firsts = scratch.save(windows.groupBy("hash").agg(F.min("first").alias("least")), "firsts")
    run = lambda start, end, first: F.struct(start.alias("from"), end.alias("to"), first.alias("first"))
    partly = scratch.save(windows.join(firsts, "hash").groupBy("anchor", "content").agg(
        F.collect_list(run(F.col("at"), F.col("at") + 1, F.col("least"))).alias("runs")), "partly")
    whole = F.array(run(F.lit(0).cast("long"), F.col("place.n"), F.col("place.id")))
    runs = scratch.save(contents.join(partly, ["anchor", "content"], "left")
                        .select("anchor", "content", F.coalesce("runs", whole).alias("runs")), "runs")
    place = F.struct((F.col("start") + F.col("run.from")).alias("from"), (F.col("start") + F.col("run.to")).alias("to"),
                     F.col("run.first").alias("first"))
    confirmed = scratch.save(
        matched.join(runs, ["anchor", "content"]).select("id", "start", F.explode("runs").alias("run"))
        .where("run.first < id").groupBy("id").agg(F.collect_list(place).alias("found")), "confirmed")
    scratch.release("matched", "contents", "several", "mixed", "windows", "firsts", "partly", "runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", _SHARD_BYTES):
            words = [[w.decode() for w in x.split()] for x in text_bytes(batch.column("text"))]
            automaton = ahocorasick.Automaton()
            for own, nominated in zip(words, batch.column("found").to_pylist()):
                for passage, size, first in _passages(nominated or [], own, window):
                    automaton.add_word(passage, (size, first))
            automaton.make_automaton()
            rows, kept = [], []
            for doc, own in zip(batch.column("id").to_pylist(), words):
                gone = (_covered(f" {' '.join(own)} ", doc, automaton, len(own)) if len(automaton)
                        else np.zeros(len(own), bool))
                rest = " ".join([w for w, g in zip(own, gone.tolist()) if not g] if gone.any() else own)
                kept.append(rest)
                rows.append((len(own), int(gone.sum()), hashlib.sha256(rest.encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(x) for x in zip(*rows)], *[pa.array(kept, pa.string())] * with_kept],
                ["id", "n_words", "n_removed", "kept_sha256", *["kept"] * with_kept])

    out = source.join(confirmed, "id", "left").mapInArrow(
        remove, "id long, n_words long, n_removed long, kept_sha256 string" + ", kept string" * with_kept)
    return out.withColumnRenamed("id", id_col)
