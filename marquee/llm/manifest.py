"""Merkle manifest of a dataset: one digest that fixes every row.

Each row has a digest (its leaf). The leaves of a group form a tree in which
two neighbours become one digest, level by level, and the tops of all groups
form one more tree. The last digest is the root.

Built levels are stored as node rows that link to a parent. A link climbs up to
``LINK_LEVELS`` levels at once and holds the siblings on the way, so a group of
2^40 rows needs five steps. To check a row, a recursive query starts from its
digest, joins the parents one after another, appends their siblings and folds
the digest with them. A changed row ends at another root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch
from marquee.operators.common import dense_rank_total

LINK_LEVELS = 8
_PATH = "array<struct<before: binary, after: binary>>"
_NODE = "struct<tree: long, step: int, position: long>"

_CLIMB = """
WITH RECURSIVE climb (id, parent, siblings, folded) AS (
  SELECT id, parent, {siblings}, {fold} FROM {{leaves}} AS link
  UNION ALL
  SELECT climb.id, link.parent, concat(climb.siblings, {siblings}), {fold}
  FROM climb JOIN {{nodes}} AS link ON climb.parent = link.node
)
SELECT id, siblings, folded FROM climb WHERE parent IS NULL
""".format(
    siblings="aggregate(link.path, X'', (found, level) -> concat(found, level.before, level.after))",
    fold="aggregate(link.path, folded, (digest, level) -> "
         "sha2(concat(lower(hex(level.before)), digest, lower(hex(level.after))), 256))")


@dataclass
class Manifest:
    """``leaves`` has a row per dataset row (id, leaf, subroot and its link), ``nodes`` the links above; ``root``
    is null for an empty dataset."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each as its length in UTF-8 bytes, a colon and its text; '-' for null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(part, columns)), 256)


def _join(digests: list[str]) -> list[str]:
    """The next level: each two neighbours become one digest, a last single one too."""
    return [hashlib.sha256("".join(digests[i:i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _link(level: DataFrame) -> DataFrame:
    """Link the nodes of a level to their parents up to ``LINK_LEVELS`` levels above.

    ``level`` has id, tree, position, size (nodes of that tree at this level)
    and digest. Adds ``block`` (the parent's position), ``path`` (siblings
    before and after, from the lowest level up) and ``top`` (the parent's
    digest). A block has at most 2^LINK_LEVELS nodes, however large its tree.
    """
    blocks = level.groupBy("tree", "size", F.shiftright("position", LINK_LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "digest", "id"))).alias("members"))

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                levels = [[m["digest"] for m in block["members"]]]
                height = min(LINK_LEVELS, (block["size"] - 1).bit_length())
                for _ in range(height):
                    levels.append(_join(levels[-1]))
                raw = [[bytes.fromhex(d) for d in digests] + [b""] for digests in levels]
                paths = [[{"before": raw[h][(i >> h) - 1] if i >> h & 1 else b"",
                           "after": b"" if i >> h & 1 else raw[h][(i >> h) + 1]} for h in range(height)]
                         for i in range(len(levels[0]))]
                rows = len(paths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([m["id"] for m in block["members"]], id_type(batch)),
                     *(pa.array([block[name]] * rows, pa.int64()) for name in ("tree", "size", "block")),
                     pa.array([m["position"] for m in block["members"]], pa.int64()), pa.array(levels[0]),
                     pa.array(paths, pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))),
                     pa.array(levels[-1] * rows)],
                    ["id", "tree", "size", "block", "position", "digest", "path", "top"])

    def id_type(batch: pa.RecordBatch) -> pa.DataType:
        return batch.schema.field("members").type.value_type.field("id").type

    kind = level.schema["id"].dataType.simpleString()
    return blocks.mapInArrow(climb, f"id {kind}, tree long, size long, block long, position long, digest string, "
                                    f"path {_PATH}, top string")


def _node(tree: Column, step: Column, position: Column) -> Column:
    return F.struct(tree.alias("tree"), step.alias("step"), position.alias("position")).cast(_NODE)


def _grow(level: DataFrame, end: Column, scratch: Scratch, label: str) -> tuple[list[DataFrame], DataFrame]:
    """Link a level (see ``_link``) and all levels above it; returns the links by step, and the top of each tree.

    ``end`` is the parent of a tree's last link.
    """
    links, tops, more = [], [], True
    while more:
        step, whole = len(links), F.col("size") <= 1 << LINK_LEVELS
        above = F.when(whole, end).otherwise(_node(F.col("tree"), F.lit(step + 1), F.col("block")))
        linked = scratch.save(_link(level).withColumn("parent", above), f"{label}-{step}")
        links.append(linked.withColumn("node", _node(F.col("tree"), F.lit(step), F.col("position"))))
        parents = linked.where(F.col("position") % (1 << LINK_LEVELS) == 0)
        tops.append(parents.where(whole).select("tree", F.col("top").alias("digest")))
        level = parents.where(~whole).select("id", "tree", F.col("block").alias("position"),
                                             F.ceil(F.col("size") / (1 << LINK_LEVELS)).alias("size"),
                                             F.col("top").alias("digest"))
        more = not level.isEmpty()
    return links, scratch.save(reduce(DataFrame.unionByName, tops), f"{label}-tops")


def build_manifest(rows: DataFrame, id_col: str, group_col: str, leaf: Column) -> Manifest:
    """Trees over the digests ``leaf`` of all rows.

    The rows of each group ascend by id, groups by name; null comes first in
    both, and strings compare by their UTF-8 bytes. Rows of equal id follow
    their digest. A group with one row has that row's digest as its top.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    named = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("name"), leaf.alias("digest"))
    ranked = scratch.save(dense_rank_total(named, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), "digest"]), "ranked")
    groups = ranked.groupBy("name").agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = scratch.save(dense_rank_total(groups, ["first"], out="tree").withColumnRenamed("name", "group"), "groups")
    level = ranked.join(groups, F.equal_null("name", "group")).select(
        "id", "tree", (F.col("rank") - F.col("first")).alias("position"), "size", "digest")
    top, place = F.lit(0), F.col("tree") - 1
    links, subroots = _grow(level, _node(top, F.lit(0), place), scratch, "rows")
    tops = subroots.select(F.lit(None).cast("string").alias("id"), top.cast("long").alias("tree"), place.alias("position"),
                           F.lit(subroots.count()).alias("size"), "digest")
    top_links, roots = _grow(tops, F.lit(None).cast(_NODE), scratch, "groups-above")
    nodes = reduce(DataFrame.unionByName, [x.select("node", "parent", "path") for x in links[1:] + top_links])
    leaves = links[0].join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        "id", F.col("digest").alias("leaf"), "subroot", "parent", "path")
    root = roots.first()
    return Manifest(leaves, scratch.save(nodes, "nodes"), root and root["digest"])


def check_rows(manifest: Manifest, claimed: DataFrame) -> DataFrame:
    """Fold each claimed digest (id, folded) up to a root and compare it with the manifest's.

    Ids must be unique and in the manifest. Returns id, leaf, subroot, root,
    proof (all siblings on the way, in order, as hexadecimal text),
    folded_root and verified.
    """
    spark = claimed.sparkSession
    scratch = Scratch(spark, "manifest-check")
    given = claimed.select(F.col("id").alias("claimed_id"), "folded")
    start = (manifest.leaves.select("id", "parent", "path").join(given, F.equal_null("id", "claimed_id"))
             .drop("claimed_id"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as many rows as the dataset has, at every step
    try:
        climbed = scratch.save(spark.sql(_CLIMB, leaves=start, nodes=manifest.nodes), "climbed")
    finally:
        spark.conf.set(limit, before)
    root = F.lit(manifest.root).cast("string")
    climbed = climbed.withColumnRenamed("id", "claimed_id")
    return manifest.leaves.select("id", "leaf", "subroot").join(climbed, F.equal_null("id", "claimed_id")).select(
        "id", "leaf", "subroot", root.alias("root"), F.lower(F.hex("siblings")).alias("proof"),
        F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
