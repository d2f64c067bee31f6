"""Chart files that restate days: what holds now, and what held when.

A file states a whole day of a source at once, at the time it was last
written. A later file replaces the day, also the ranks that it lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import text as T
from marquee.operators import chart as CH
from marquee.operators.common import first_by

DAY = ("date", "source")
VALUES = ("title",) + CH.MEASURES


def with_source(cast: DataFrame) -> DataFrame:
    """Source names trimmed and in upper case; a missing name, or a chart without the column, is the article source."""
    source = F.upper(T.strip_ws("source")) if "source" in cast.columns else F.lit(None).cast("string")
    default = CH.SOURCE_KEYS[0][0]
    return cast.withColumn("source", F.when(source != "", source).otherwise(default))


def fault() -> Column:
    """First reason why a row can't be part of a chart, null if it can."""
    def unless(good: Column, name: str) -> Column:
        return F.when(~F.coalesce(good, F.lit(False)), name)
    return F.coalesce(
        unless(F.col("date").isNotNull(), "date"), unless(F.col("rank").between(1, 10), "rank"),
        unless(T.strip_ws("title") != "", "title"), unless(F.col("gross_eur") >= 0, "gross_eur"),
        unless(F.col("source").isin(*[name for name, _ in CH.SOURCE_KEYS]), "source"))


def split_rows(cast: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and the others with their ``reason``."""
    marked = with_source(cast).withColumn("reason", fault())
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(F.col("reason").isNotNull())


def statements(cast: DataFrame) -> DataFrame:
    """One row per (date, source, file, rank): its lowest valid line, with the file's time as ``stated_at``."""
    valid, _ = split_rows(cast)
    times = cast.groupBy("file_name").agg(F.max("written_at").alias("stated_at"))
    rows = valid.select("file_name", "line_no", "date", "source", "rank", *VALUES)
    return first_by(rows, [*DAY, "file_name", "rank"], ["line_no"]).join(times, "file_name")


def current_chart(cast: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The chart after all files, or after those written up to ``as_of``.

    Files of equal time: the greater name wins. A day's statements are few, so
    the window holds little even where one file has many days.
    """
    stated = statements(cast)
    if as_of is not None:
        stated = stated.where(F.col("stated_at") <= F.lit(as_of).cast("timestamp_ntz"))
    latest = F.max(F.struct("stated_at", "file_name")).over(Window.partitionBy(*DAY))
    return (stated.withColumn("latest", latest).where(F.col("latest.file_name") == F.col("file_name"))
            .select("date", "source", "rank", *VALUES, "file_name"))


def chart_history(cast: DataFrame) -> DataFrame:
    """Every state that a chart line has had, from ``known_from`` until before ``known_to`` (null: still so).

    Successive statements of a day that agree on a rank form one row.
    """
    stated = statements(cast)
    files = (stated.groupBy(*DAY, "stated_at").agg(F.max("file_name").alias("file_name")))
    in_time = Window.partitionBy(*DAY).orderBy("stated_at")
    files = files.select(*DAY, "file_name", F.row_number().over(in_time).alias("turn"),
                         F.lead("stated_at").over(in_time).alias("next_at"))
    rows = stated.join(files, [*DAY, "file_name"]).withColumn("state", F.struct(*VALUES))
    line = Window.partitionBy(*DAY, "rank").orderBy("turn")
    same = (F.lag("turn").over(line) == F.col("turn") - 1) & F.lag("state").over(line).eqNullSafe(F.col("state"))
    runs = rows.withColumn("starts", ~F.coalesce(same, F.lit(False))).withColumn("run", F.count_if("starts").over(line))
    return runs.groupBy(*DAY, "rank", "run").agg(
        F.min("stated_at").alias("known_from"), F.max_by("next_at", "turn").alias("known_to"),
        F.first("state").alias("state")).select(*DAY, "rank", "known_from", "known_to", "state.*")


def chart_at(history: DataFrame, time: dt.datetime) -> DataFrame:
    """The chart as it was known at a time."""
    at = F.lit(time).cast("timestamp_ntz")
    known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.where(known).drop("known_from", "known_to")
