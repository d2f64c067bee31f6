"""Delete later copies of repeated runs of lines.

Winnowing: of every window of consecutive lines, the line with the smallest
hash is its fingerprint. Equal windows have equal fingerprints, so a run that
occurs twice is bound to share one, and most unique text is ruled out by its
fingerprints alone. The windows left are compared by a hash of all their lines;
a longer match is the union of its windows. Everything here is built from
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch


def deduplicate_lines(docs: DataFrame, min_lines: int = 3, text: str = "text", id_col: str = "doc_id",
                      min_words: int = 50) -> DataFrame:
    """Remove each line in a run of ``min_lines`` or more lines that also occurs earlier.

    A shorter run counts too if it has ``min_words`` or more words, as one line
    may hold a whole paragraph; short common lines stay.

    Earlier means in a document with a smaller id or further up in the same
    one; runs are judged on the input. Blank lines belong to no run and stay.
    Returns all columns of ``docs`` with the text replaced, and
    ``removed_lines``. A null or empty text is left as it is. Ids are unique.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")

    def add_words(total, line):
        return total + line["words"]

    lines = F.transform(F.split(F.col(text), "\n"),
                        lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("hash"),
                                              F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    hashed = scratch.save(docs.where(F.col(text).isNotNull())
                          .select(F.col(id_col).alias("id"), F.filter(lines, lambda x: x["words"] > 0).alias("lines"))
                          .where((F.size("lines") >= min_lines) | (F.aggregate("lines", F.lit(0), add_words) >= min_words)),
                          "hashed")

    def window(start, size):
        inside = F.slice("lines", start, size)
        least = F.array_min(F.transform(inside, lambda x: F.struct(x["hash"].alias("fingerprint"), x["at"].alias("at"))))
        return F.struct(start.alias("start"), least.alias("least"), F.xxhash64(inside.getField("hash")).alias("content"),
                        inside.getField("at").alias("covers"))

    def windows_of(size):
        starts = F.when(F.size("lines") >= size, F.sequence(F.lit(1), F.size("lines") - size + 1)).otherwise(F.array())
        if size < min_lines:
            starts = F.filter(starts, lambda x: F.aggregate(F.slice("lines", x, size), F.lit(0), add_words) >= min_words)
        return F.transform(starts, lambda x: window(x, size))

    found = F.concat(*map(windows_of, range(1, min_lines + 1)))
    windows = scratch.save(hashed.select("id", F.explode(found).alias("w"))
                           .select("id", "w.start", "w.least.*", "w.content", "w.covers"), "windows")

    place = F.struct("id", "at")
    shared = scratch.save(windows.groupBy("fingerprint").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                          .where("first != last").select("fingerprint"), "shared")
    matching = windows.join(shared, "fingerprint", "left_semi").select("id", "start", "fingerprint", "content")
    first = scratch.save(matching.groupBy("fingerprint", "content").agg(
        F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "first")
    gone = scratch.save(
        windows.join(first, ["fingerprint", "content"]).where(F.struct("id", "start") > F.col("first"))
        .select("id", F.explode("covers").alias("at")).distinct(), "gone")
    removed = scratch.save(gone.groupBy("id").agg(F.count("*").cast("int").alias("n")), "removed")
    scratch.release("hashed", "windows", "shared", "first")

    kept = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(removed, "id", "left_semi")
            .select("id", F.posexplode(F.split("text", "\n")).alias("at", "line")).join(gone, ["id", "at"], "left_anti")
            .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).getField("line").alias("rest")))
    cleaned = scratch.save(removed.join(kept, "id", "left").select(
        F.col("id").alias("_id"), F.col("n").alias("_n"), F.coalesce(F.array_join("rest", "\n"), F.lit("")).alias("_text")),
        "cleaned")
    changed = F.when(cleaned["_n"].isNull(), docs[text]).otherwise(cleaned["_text"])
    return docs.join(cleaned, docs[id_col] == cleaned["_id"], "left").select(
        *[changed.alias(c) if c == text else docs[c] for c in docs.columns if c != "removed_lines"],
        F.coalesce(cleaned["_n"], F.lit(0)).alias("removed_lines"))
