"""Find benchmark items in training documents, with small edits.

An item counts as found if some part of the document is within the item's
error budget of character edits. Cut into one piece more than the budget, at
least one piece of the item must appear there unchanged. So an automaton of
all pieces finds every place worth a look, and Myers' bit-parallel algorithm
measures the edit distance there.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import in_chunks
from marquee.session import make_importable_on_workers


def normalised(text: str) -> str:
    """Lower case, with single spaces between words."""
    return " ".join(text.lower().split())


def closest_part(pattern: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any part of ``text``, and where the first such part ends."""
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    full = (1 << len(pattern)) - 1
    last = 1 << len(pattern) >> 1
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = ((equal & up) + up ^ up) | equal
        grown, shrunk = down | full & ~(diagonal | up), up & diagonal
        if grown & last:
            score += 1
        elif shrunk & last:
            score -= 1
            if score < best:
                best, end = score, i
        grown, shrunk, vertical = grown << 1 & full, shrunk << 1 & full, equal | down
        up, down = shrunk | full & ~(vertical | grown), grown & vertical
    return best, end


class ItemFinder:
    """Automaton over the pieces of some items."""

    def __init__(self, items: list[tuple[int, str]], chars_per_error: int):
        self.texts = [(key, text, len(text) // chars_per_error) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text, budget) in enumerate(self.texts):
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((i, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Key, distance and end of the closest part for every item within its budget."""
        shifts: dict[int, set[int]] = {}
        for at, places in self.automaton.iter(text):
            for i, end in places:
                shifts.setdefault(i, set()).add(at + 1 - end)
        for i, starts in shifts.items():
            key, item, budget = self.texts[i]
            best = (budget + 1, 0)
            ordered = sorted(starts)
            while ordered and best[0]:
                first = last = ordered.pop(0)
                while ordered and ordered[0] - last <= 2 * budget:  # overlapping places are measured together
                    last = ordered.pop(0)
                begin = max(0, first - budget)
                distance, end = closest_part(item, text[begin:last + len(item) + budget])
                best = min(best, (distance, begin + end))
            if best[0] <= budget:
                yield key, *best


def find_items(docs: DataFrame, items: DataFrame, chars_per_error: int = 16, text: str = "text",
               id_col: str = "doc_id", item_text: str = "text", item_id: str = "item_id",
               shard_chars: int = 8_000_000) -> DataFrame:
    """Every document and item where the document holds the item.

    Case and white space don't count. An item may differ by one character edit
    for every ``chars_per_error`` of its characters. Returns the two ids, the
    ``distance`` of the closest part and ``end``, its end in the normalised
    text (the first of equally close parts). Null or blank texts and items
    match nothing; repeated items are each reported.

    The items are dealt to shards of about ``shard_chars`` characters, which
    bounds what is broadcast; the documents are read once for each shard.
    """
    spark = docs.sparkSession
    make_importable_on_workers(spark)
    usable = items.where(F.col(item_text).isNotNull()).select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = total // shard_chars + 1
    source = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, id_col), (items, item_id))]

    def found_in(shard: int) -> DataFrame:
        rows = usable.where(F.pmod(F.xxhash64("id", "text"), F.lit(shards)) == shard).collect()
        shared = spark.sparkContext.broadcast([(r[0], x) for r in rows if (x := normalised(r[1]))])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value, chars_per_error) if shared.value else None
            for batch in in_chunks(batches, "text", 1 << 23):
                found = [(doc, *hit) for doc, value in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())
                         if finder for hit in finder.find(normalised(value))]
                if found:
                    yield pa.RecordBatch.from_pydict(dict(zip(("id", "item", "distance", "end"), map(list, zip(*found)))))

        return source.mapInArrow(search, f"id {kinds[0]}, item {kinds[1]}, distance long, end long")

    out = found_in(0)
    for shard in range(1, shards):
        out = out.unionByName(found_in(shard))
    return out.select(F.col("id").alias(id_col), F.col("item").alias(item_id), "distance", "end")
