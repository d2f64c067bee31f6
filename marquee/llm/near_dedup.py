"""Groups of near-identical documents.

Documents are sets of word shingles, and two are linked if the Jaccard
similarity of their sets reaches a threshold. A MinHash signature estimates
it: two documents agree in each coordinate with a probability equal to their
similarity.

Signatures are joined through an inverted index that posts each document
under (coordinate, value) pairs. Two signatures that agree in enough
coordinates must share one of their rarest few, so only that prefix is
posted and the long lists of common values are skipped. What agrees often
enough is confirmed on the full shingle sets.

Documents with equal sets are one from the start. In a large group of near
copies each member is compared with the group's most typical one first; only
documents that are still apart after that are compared among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.storage import Scratch
from marquee.llm.text_arrays import Words, in_chunks, mix, segment_hashes, text_bytes

COORDINATES = 32
#: Pairs that agree in fewer coordinates are not looked at. At a similarity of 0.8, 3 pairs in 100,000 do.
MIN_AGREEING = 16
_PREFIX = COORDINATES - MIN_AGREEING + 1
_BUCKETS = 1 << 17
#: Lists with more documents are worth a closer look at their shingles.
_CROWDED = 100
#: Shingles of crowded documents count as rare up to this number of documents.
_RARE = 48
_seeds = np.random.default_rng(7).integers(0, 2**63, (2, COORDINATES), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    ASCII letters count as lower case. A text with fewer words is one shingle,
    a text without words the empty set.
    """
    words = Words([x.lower() for x in texts])
    hashes, first, last = words.hashes(), words.bounds[:-1], words.bounds[1:]
    starts = np.arange(max(0, len(hashes) - size + 1))
    shingles = segment_hashes(hashes, starts, starts + size)
    short = segment_hashes(hashes, first, last)
    return [np.unique(shingles[a:b - size + 1]) if b - a >= size else short[i:i + (b > a)]
            for i, (a, b) in enumerate(zip(first.tolist(), last.tolist()))]


def signatures(docs: DataFrame, size: int, text: str, id_col: str) -> DataFrame:
    """Set size, a 128-bit hash of the set and the packed signature of every document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", 1 << 21):
            sets = shingle_sets(text_bytes(batch.column("text")), size)
            sizes = np.fromiter(map(len, sets), np.int64, len(sets))
            (full,) = np.nonzero(sizes)
            low, high = np.zeros((2, len(sets)), np.uint64)
            values = np.zeros((len(sets), COORDINATES), np.uint32)
            if len(full):
                everything, at = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                low[full] = np.add.reduceat(mix(everything), at)
                high[full] = np.add.reduceat(mix(everything ^ _seeds[0, 0]), at)
                for i, (offset, factor) in enumerate(_seeds.T):
                    values[full, i] = np.minimum.reduceat((everything ^ offset) * factor, at) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)),
                 pa.array([x.tobytes() for x in values], pa.binary())], ["id", "n", "low", "high", "signature"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(sign, "id long, n long, low long, high long, signature binary"))


def _keys(signature: pa.Array) -> np.ndarray:
    """One 64-bit key for each coordinate and value."""
    values = np.frombuffer(b"".join(signature.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return mix(values.astype(np.uint64) | np.arange(1, COORDINATES + 1, dtype=np.uint64) << np.uint64(32))


def _postings(distinct: DataFrame) -> DataFrame:
    """Each document under the keys of its rarest coordinates, with how typical it is.

    Rarity comes from counts in a fixed number of buckets. Any order that all
    documents share keeps the join complete, so shared buckets only cost time.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            total += np.bincount((_keys(batch.column("signature")) % np.uint64(_BUCKETS)).astype(np.int64).ravel(),
                                 minlength=_BUCKETS)
        (used,) = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = (distinct.select("signature").mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    frequency = np.zeros(_BUCKETS, np.uint64)
    frequency[counted["bucket"]] = counted["n"]
    shared = distinct.sparkSession.sparkContext.broadcast(frequency)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _keys(batch.column("signature"))
            often = shared.value[(keys % np.uint64(_BUCKETS)).astype(np.int64)]
            rarest = np.argsort(often << np.uint64(32) | keys >> np.uint64(32), 1)[:, :_PREFIX]
            rows = np.repeat(np.arange(len(keys)), _PREFIX)
            typical = np.log(np.maximum(often, 1)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(keys, rarest, 1).ravel().view(np.int64)),
                 batch.column("id").take(pa.array(rows)), batch.column("n").take(pa.array(rows)),
                 pa.array(typical[rows].astype(np.float32))], ["key", "id", "n", "typical"])

    return distinct.select("id", "n", "signature").mapInArrow(post, "key long, id long, n long, typical float")


def _confirmed(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch,
               name: str) -> DataFrame:
    """Pairs (a, b) whose signatures agree often enough and whose full sets are similar enough."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint32).reshape(-1, COORDINATES)
                           for x in ("left", "right"))
            yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(1) >= MIN_AGREEING))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "left", 1 << 20):
            left, right = (shingle_sets(text_bytes(batch.column(x)), size) for x in ("left", "right"))
            shared = np.array([len(np.intersect1d(x, y, True)) for x, y in zip(left, right)], np.int64)
            united = np.array([len(x) + len(y) for x, y in zip(left, right)], np.int64) - shared
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * united))

    def with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        left, right = (table.select(F.col("id").alias(key), F.col(value).alias(side))
                       for key, side in (("a", "left"), ("b", "right")))
        return pairs.join(left, "a").join(right, "b")

    likely = scratch.save(with_both(pairs, distinct, "signature").mapInArrow(agree, "a long, b long"), f"likely-{name}")
    return scratch.save(with_both(likely, docs, "text").mapInArrow(similar, "a long, b long"), f"links-{name}")


def _rare_shingles(postings: DataFrame, source: DataFrame, size: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Shingles that few other documents have, for the documents in crowded lists, and the ids of these documents."""
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_chunks(batches, "text", 1 << 20):
            sets = shingle_sets(text_bytes(batch.column("text")), size)
            rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)),
                                              pa.array(np.concatenate(sets).view(np.int64))], ["id", "shingle"])

    lists = scratch.save(postings.groupBy("key").count().where(F.col("count") > _CROWDED), "crowded-lists")
    crowded = scratch.save(postings.join(lists, "key", "left_semi").select("id").distinct(), "crowded")
    shingles = scratch.save(source.join(crowded, "id", "left_semi").mapInArrow(explode, "id long, shingle long"), "shingles")
    rare = scratch.save(shingles.groupBy("shingle").count().where(F.col("count") <= _RARE), "rare-shingles")
    found = scratch.save(shingles.join(rare, "shingle", "left_semi"), "rare")
    scratch.release("shingles", "rare-shingles", "crowded-lists")
    return found, crowded


def _still_apart(postings: DataFrame, grouped: DataFrame, rare: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs in different components that may still be similar enough.

    Two crowded documents share no more than the shingles that are not rare and
    the rare ones they are seen to share, which rules out most pairs of copies
    that were each edited in their own way. Of other documents the rare shingles
    are not known, so a pair with one of them may share the whole smaller set.
    Under each key, members outside its largest component are paired with the
    others.
    """
    placed = scratch.save(postings.join(grouped, postings["id"] == grouped["node"], "left")
                          .withColumn("component", F.coalesce("component", "id"))
                          .select("key", "id", "n", "common", "crowded", "component"), "placed")
    apart = scratch.save(
        placed.groupBy("key", "component").agg(F.count("*").alias("members"), F.min("n").alias("least_n"),
                                               F.min("crowded").alias("all_crowded"))
        .groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("main"),
                            F.count("*").alias("parts"), F.min("least_n").alias("least_n"), F.min("all_crowded").alias("all_crowded"))
        .where("parts > 1").drop("parts"), "apart")
    rest = scratch.save(placed.join(apart, "key"), "rest")
    rest = rest.join(scratch.save(rest.groupBy("id").agg(F.collect_list("key").alias("keys")), "rest-keys"), "id")

    def possible(shared, total):
        return 100 * shared >= percent * (total - shared)

    most = F.when(F.col("all_crowded"), F.col("common")).otherwise(F.col("n"))
    outside = rest.where((F.col("component") != F.col("main")) & possible(most, F.col("n") + F.greatest("least_n", most)))
    other = rest.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"),
                        F.col("common").alias("other_common"), F.col("crowded").alias("other_crowded"),
                        F.col("keys").alias("other_keys"))
    first_shared = F.array_min(F.array_intersect("keys", "other_keys")) == F.col("key")  # a pair may share many
    once = (F.col("other") == F.col("main")) | (F.col("id") < F.col("b"))
    fits = possible(F.when(F.col("crowded") & F.col("other_crowded"), F.least("common", "other_common"))
                    .otherwise(F.least("n", "m")), F.col("n") + F.col("m"))
    by_key = (outside.join(other, "key").where((F.col("component") != F.col("other")) & once & fits & first_shared)
              .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")))

    members = placed.select("id", "n", "common", "component").distinct()
    few = scratch.save(rare.join(members, "id"), "rare-members")
    partner = few.select("shingle", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"),
                         F.col("common").alias("other_common"))
    by_shingle = (few.join(partner, "shingle")
                  .where((F.col("id") < F.col("b")) & (F.col("component") != F.col("other"))
                         & possible(F.least("n", "m"), F.col("n") + F.col("m")))
                  .groupBy(F.col("id").alias("a"), "b").agg(
                      F.first(F.least("common", "other_common")).alias("most"), F.first(F.col("n") + F.col("m")).alias("total"),
                      F.count("*").alias("shared"))
                  .where(possible(F.col("most") + F.col("shared"), F.col("total"))).select("a", "b"))
    return by_key.unionByName(by_shingle).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, text: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """Component of every document under links of at least ``percent`` percent similarity.

    Returns the id, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest id that links reach, itself included) and ``kept``, true for
    that smallest one. Documents without words have an empty set and no links.
    Ids are unique integers.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    signed = scratch.save(signatures(docs, shingle_words, text, id_col), "signed")
    distinct = scratch.save(signed.where("n > 0").groupBy("n", "low", "high")
                            .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "distinct")

    # The largest set below which only equal sets are similar enough needs no search.
    postings = scratch.save(_postings(distinct.where(F.col("n") * (100 - percent) >= percent)), "postings")
    rare, crowded = _rare_shingles(postings, source, shingle_words, scratch)
    own = scratch.save(crowded.join(rare.groupBy("id").agg(F.count("*").alias("own")), "id", "left").fillna(0, "own"), "own")
    postings = scratch.save(postings.join(own, "id", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
                            .withColumn("crowded", F.col("own").isNotNull()).drop("own"), "bounded-postings")
    scratch.release("postings")
    leaders = scratch.save(
        postings.groupBy("key").agg(
            F.max_by(F.struct(F.col("id").alias("b"), F.col("n").alias("m")),
                     F.struct(F.col("common") / F.col("n"), "typical", "id")).alias("leader"), F.count("*").alias("posted"))
        .where("posted > 1").select("key", "leader.*"), "leaders")
    near_size = (F.col("n") * 100 >= F.col("m") * percent) & (F.col("m") * 100 >= F.col("n") * percent)
    first = (postings.join(leaders, "key").where((F.col("id") != F.col("b")) & near_size)
             .select(F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b")).distinct())
    links = _confirmed(first, distinct, source, shingle_words, percent, scratch, "leaders")

    grouped = scratch.save(connected_components(links), "grouped")
    second = _still_apart(postings, grouped, rare, percent, scratch)
    more = _confirmed(second, distinct, source, shingle_words, percent, scratch, "rest")

    groups = scratch.save(connected_components(links.unionByName(more)), "groups")
    classes = scratch.save(distinct.join(groups, distinct["id"] == groups["node"], "left")
                           .select("n", "low", "high", F.coalesce("component", "id").alias("component")), "classes")
    component = F.coalesce("component", "id")
    return (signed.join(classes, ["n", "low", "high"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))
