"""Title matching: exact lookups and token-set similarity joins.

The token-set score (see ``marquee.functions.similarity``) has no natural join
key: titles can reach it by one common word or by letters alone. So every title
meets every other, but cheaply. Titles are first reduced to their form, the
lower-cased distinct tokens in order, as titles of equal form have equal scores.
The forms of either side are dealt into blocks, each pair of blocks is one group
of a shuffle, and a group compares its pairs with array arithmetic. Memory
depends on the size of a block only; the pairs are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.similarity import similar_forms

MIN_SCORE = 85.0
BLOCKS = 8  # a side; their pairs are the tasks


def title_form(title: Column) -> Column:
    """Distinct lower-cased tokens in order, joined by spaces; empty without a token."""
    tokens = F.split(F.lower(title), r"(?U)[\s\x1C-\x1F]+")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(tokens, lambda t: t != ""))), " ")


def _pairs_of_group(keys: list[str], min_score: float) -> Callable[[tuple, pa.Table], pa.Table]:
    def pairs(key: tuple, group: pa.Table) -> pa.Table:
        left, right = (group.filter(pc.equal(group["_left"], side))["_form"].to_pylist() for side in (True, False))
        found = list(similar_forms(left, right, min_score))
        columns = {name: pa.repeat(value, len(found)) for name, value in zip(keys, key)}
        for at, (name, kind) in enumerate((("_lf", pa.string()), ("_rf", pa.string()), ("score", pa.float64()))):
            columns[name] = pa.array([pair[at] for pair in found], kind)
        return pa.table(columns)
    return pairs


def similar_pairs(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
                  min_score: float = MIN_SCORE, block_keys=()) -> DataFrame:
    """Pairs of titles scoring at least ``min_score`` (above 0), with the score.

    ``left`` and ``right`` hold one title per row (plus optional ``block_keys``
    that pairs must share, such as a date, and that hold few titles each).
    Both sides may be the same table.
    """
    keys = list(block_keys)

    def titles(df: DataFrame, key: str, name: str, form: str) -> DataFrame:
        named = df.select(*keys, F.col(key).alias(name), title_form(F.col(key)).alias(form))
        return named.where(F.col(form) != "").dropna(subset=keys or None).distinct()

    lt, rt = titles(left, left_key, "_l", "_lf"), titles(right, right_key, "_r", "_rf")
    lf, rf = (t.select(*keys, F.col(f).alias("_form")).distinct().withColumn("_left", F.lit(f == "_lf"))
              for t, f in ((lt, "_lf"), (rt, "_rf")))
    groups = keys
    if not keys:
        groups = ["_x", "_y"]
        own, every = F.pmod(F.xxhash64("_form"), F.lit(BLOCKS)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
        lf = lf.select(own.alias("_x"), every.alias("_y"), "_form", "_left")
        rf = rf.select(every.alias("_x"), own.alias("_y"), "_form", "_left")
    both = lf.unionByName(rf)
    fields = ", ".join(f"`{c}` {both.schema[c].dataType.simpleString()}" for c in groups)
    # A fixed number of partitions: the groups are small, but their pairs take time.
    scored = (both.repartition(BLOCKS * BLOCKS, *groups).groupBy(*groups)
              .applyInArrow(_pairs_of_group(groups, min_score), f"{fields}, _lf string, _rf string, score double"))
    return (scored.select(*keys, "_lf", "_rf", "score").join(lt, [*keys, "_lf"]).join(rt, [*keys, "_rf"])
            .select(*keys, F.col("_l").alias(left_key), F.col("_r").alias(right_key), "score"))


def resolve_films_exact(titles: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Lowest current film key whose lower-cased chart title equals the lower-cased title."""
    current = (dim_film.where(F.col("is_current"))
               .groupBy(F.lower("title_cineguru").alias("_low")).agg(F.min("film_key").alias("film_key")))
    return (titles.select("title").distinct()
            .join(current, F.lower(F.col("title")) == F.col("_low"), "left")
            .select("title", "film_key"))


def resolve_films_fuzzy(titles: DataFrame, dim_film: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Best current film by token-set score for titles without an exact match.

    Ties go to the lowest film key; titles with no film at ``min_score`` or
    more get nulls.
    """
    current = dim_film.where(F.col("is_current")).select("film_key", F.col("title_cineguru").alias("film_title"))
    pairs = similar_pairs(titles, "title", current.select("film_title").distinct(), "film_title", min_score)
    keyed = pairs.join(current, "film_title")
    best = keyed.groupBy("title").agg(
        F.min_by(F.struct("film_key", "score"), F.struct(-F.col("score"), F.col("film_key"))).alias("b"))
    return (titles.select("title").distinct().join(best, "title", "left")
            .select("title", F.col("b.film_key").alias("film_key"), F.col("b.score").alias("score")))
