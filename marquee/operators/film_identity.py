"""Facts under the right film: duplicate films united, facts moved to the version of their day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.operators import warehouse as W
from marquee.operators.common import dense_rank_total, first_by

CHART_LINE = ["date_key", "source_key"]


def _films_by_catalog_id(dim_film: DataFrame, top_hits: DataFrame) -> DataFrame:
    """One row per film with a catalog id, its own or else that of the first search hit for its title."""
    current = first_by(dim_film.where("is_current").select("film_id", "film_key", "tmdb_id", "title_cineguru"),
                       ["film_id"], ["film_key"])
    hits = top_hits.select(F.col("query_title").alias("title_cineguru"), F.col("tmdb_id").alias("hit_id"))
    return (current.join(hits, "title_cineguru", "left")
            .select("film_id", "film_key", F.col("tmdb_id").isNull().alias("searched"),
                    F.coalesce("tmdb_id", "hit_id").alias("tmdb_id")).where(F.col("tmdb_id").isNotNull()))


def find_duplicate_films(dim_film: DataFrame, top_hits: DataFrame, fact: DataFrame) -> DataFrame:
    """Films that share a catalog id with an earlier one, and whether they can merge into it.

    The kept film has the lowest id, films with a catalog id of their own
    first. The others follow in order of id. One merges unless it has a line
    in the same chart as the kept film or as one merged before it. That is the
    first independent set of the graph of shared charts, so all groups are
    solved together in a few rounds, however long they are.
    """
    films = _films_by_catalog_id(dim_film, top_hits)
    kept = films.groupBy("tmdb_id").agg(F.min(F.struct("searched", "film_id")).alias("kept"), F.count("*").alias("n"))
    shared = films.join(kept.where("n > 1").select("tmdb_id", F.col("kept.film_id").alias("kept_film_id")), "tmdb_id")
    nodes = dense_rank_total(shared, ["tmdb_id", F.col("film_id") != F.col("kept_film_id"), "film_id"], out="ord").checkpoint()
    lines = (fact.join(dim_film.select("film_key", "film_id"), "film_key")
             .join(nodes.select("film_id", "tmdb_id", "ord"), "film_id").select("tmdb_id", "ord", *CHART_LINE)).checkpoint()
    charts = lines.distinct()
    clashes = (charts.withColumnRenamed("ord", "lo").join(charts.withColumnRenamed("ord", "hi"), ["tmdb_id", *CHART_LINE])
               .where("lo < hi").select("lo", "hi").distinct().checkpoint())
    merged = W.first_independent_set(fact.sparkSession, nodes, clashes)
    counts = lines.groupBy("ord").agg(F.count("*").alias("facts"))
    return (nodes.where(F.col("film_id") != F.col("kept_film_id")).join(merged, "ord").join(counts, "ord", "left")
            .select("film_id", "kept_film_id", "tmdb_id", F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
                    F.col("inset").alias("merged")))


def merge_films(duplicates: DataFrame, dim_film: DataFrame, fact: DataFrame, closed_on: dt.date):
    """Apply ``find_duplicate_films``: the next film dimension, and facts with their old and new key.

    Facts go to the kept film's current version. A merged film's current
    version ends on ``closed_on``, or on its first day if that is later.
    """
    merged = duplicates.where("merged").select("film_id", "kept_film_id")
    target = (dim_film.where("is_current").groupBy(F.col("film_id").alias("kept_film_id"))
              .agg(F.min("film_key").alias("new_film_key")))
    keys = dim_film.select("film_key", "film_id").join(merged, "film_id").join(target, "kept_film_id")
    moves = fact.join(keys.select("film_key", "new_film_key"), "film_key")
    ended = dim_film.join(merged.select("film_id", F.lit(True).alias("_ends")), "film_id", "left")
    ends = F.col("is_current") & F.coalesce("_ends", F.lit(False))
    films = (ended.withColumn("valid_to", F.when(ends, F.greatest("valid_from", F.lit(closed_on))).otherwise(F.col("valid_to")))
             .withColumn("is_current", F.col("is_current") & ~ends).select(*dim_film.columns))
    return films, moves


def misplaced_facts(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Facts whose film version doesn't hold their date while another version of the film does.

    ``moved`` is false where the chart already has a fact of the right
    version, or where a fact with a lower key moves there. Facts without a
    film or without any fitting version are left out.
    """
    versions = dim_film.select("film_key", "film_id", "valid_from", "valid_to")
    day = D.date_from_key("date_key")
    away = (fact.select(*CHART_LINE, "film_key", day.alias("day")).join(versions, "film_key")
            .where(~F.col("day").between(F.col("valid_from"), F.col("valid_to")))
            .select(*CHART_LINE, F.col("film_key").alias("old_film_key"), "film_id", "day"))
    fitting = (away.join(versions, "film_id").where(F.col("day").between(F.col("valid_from"), F.col("valid_to")))
               .groupBy(*CHART_LINE, "old_film_key").agg(F.min("film_key").alias("new_film_key")))
    taken = fact.select(*CHART_LINE, F.col("film_key").alias("new_film_key"), F.lit(True).alias("taken")).distinct()
    first = F.min("old_film_key").over(Window.partitionBy(*CHART_LINE, "new_film_key")) == F.col("old_film_key")
    return (fitting.withColumn("first", first).join(taken, [*CHART_LINE, "new_film_key"], "left")
            .select(*CHART_LINE, "old_film_key", "new_film_key", (F.col("first") & F.col("taken").isNull()).alias("moved")))


def moved_facts(fact: DataFrame, misplaced: DataFrame) -> DataFrame:
    """The stored facts that move, with their old ``film_key`` and the new one."""
    moves = misplaced.where("moved").select(*CHART_LINE, F.col("old_film_key").alias("film_key"), "new_film_key")
    return fact.join(moves, [*CHART_LINE, "film_key"])
