"""Stored facts brought in line with a corrected chart.

A load only adds facts whose key is new, so a day that a later file corrects
keeps its first values. Here the chart's rows of a day and source replace the
stored facts of that day and source; other days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators import warehouse as W
from marquee.operators.common import first_by

CHART_LINE = ["date_key", "source_key"]
FILM_LINE = [*CHART_LINE, "listed", "film"]
VALUES = ("rank", "gross_eur", "admissions", "cinemas", "total_gross_eur")


def _by_film(rows: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Rows with their film: all versions of a film are one, and a key outside the dimension is a film of its own."""
    return (rows.join(dim_film.select("film_key", "film_id"), "film_key", "left")
            .withColumn("listed", F.col("film_id").isNotNull()).withColumn("film", F.coalesce("film_id", "film_key")).drop("film_id"))


def chart_lines(chart: DataFrame, keys: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Rows of the current chart with the keys of their fact. ``keys`` has the film key of each title."""
    rows = (chart.withColumn("source_key", W.source_key_column()).withColumn("date_key", D.key_from_date("date"))
            .join(keys.select("title", "film_key"), "title"))
    return _by_film(rows.select(*CHART_LINE, "film_key", "title", *VALUES), dim_film)


def left_out(lines: DataFrame) -> DataFrame:
    """Chart rows that make no fact, because their film has a better rank in the same chart."""
    best = lines.groupBy(*FILM_LINE).agg(F.min("rank").alias("kept_rank"))
    return lines.join(best, FILM_LINE).where("rank > kept_rank").select(*CHART_LINE, "film_key", "title", "rank", "kept_rank")


def restated_facts(lines: DataFrame, fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """One row per fact to insert, update or delete, with its new values (null on deletes).

    A film's best rank counts, and of its stored facts of the day the one with
    the lowest key; the others are deleted. A measure that the chart lacks
    keeps its stored value. Applied once, a second run finds nothing to change.
    """
    said = first_by(lines.drop("title"), FILM_LINE, ["rank"]).select(
        *FILM_LINE, F.col("film_key").alias("new_key"), F.struct(*VALUES).alias("said"))
    columns = [c for c in ("created_at",) if c in fact.columns]
    stored = _by_film(fact.select(*CHART_LINE, "film_key", *VALUES, *columns)
                      .join(lines.select(*CHART_LINE).distinct(), CHART_LINE, "left_semi"), dim_film)
    first = stored.groupBy(*FILM_LINE).agg(F.min("film_key").alias("film_key"))
    kept = stored.join(first, [*FILM_LINE, "film_key"])
    extra = stored.join(first, [*FILM_LINE, "film_key"], "left_anti").select(*CHART_LINE, "film_key", F.lit("delete").alias("action"))

    def after(name: str) -> Column:
        return F.coalesce(F.col(f"said.{name}"), F.col(name))

    same = F.lit(True)
    for name in VALUES:
        same &= after(name).eqNullSafe(F.col(name))
    action = (F.when(F.col("film_key").isNull(), "insert").when(F.col("said").isNull(), "delete").when(~same, "update"))
    new = F.col("said").isNotNull()
    changed = (kept.join(said, FILM_LINE, "full").withColumn("action", action).where(F.col("action").isNotNull())
               .select(*CHART_LINE, F.coalesce("film_key", "new_key").alias("film_key"), "action",
                       *[F.when(new, after(name)).alias(name) for name in VALUES], *columns))
    return (changed.unionByName(extra, allowMissingColumns=True)
            .withColumn("avg_per_cinema_eur", T.floor_ratio("gross_eur", "cinemas"))
            .select(*CHART_LINE, "film_key", "action", "rank", "gross_eur", "admissions", "cinemas", "avg_per_cinema_eur",
                    "total_gross_eur", *columns))
