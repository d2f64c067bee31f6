"""The whole daily chart from saved pages alone, for an installation that has no facts yet.

Each day takes its article, otherwise its latest grid page. A Sunday that has
neither is what its weekend article adds to the Thursday, Friday and Saturday
of the same chart, so those days are worked out first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators import pages as P
from marquee.operators.common import first_by

MEASURES = ("gross_eur", "admissions", "cinemas", "avg_per_cinema_eur", "total_gross_eur")


def _one_page_a_day(entries: DataFrame, max_rank: int) -> DataFrame:
    """First row per rank of the lowest url that has rows for the day."""
    ranked = first_by(entries.where(F.col("rank").between(1, max_rank)), ["date", "url", "rank"], ["line_pos"])
    chosen = ranked.groupBy("date").agg(F.min("url").alias("url"))
    return ranked.join(chosen, ["date", "url"]).select("date", "rank", "title", *MEASURES)


def latest_grid_rows(grid_pages: DataFrame, max_rank: int = 10) -> DataFrame:
    """Rows of each day's latest grid page that has any; ties go to the greater url, then html."""
    same_fetch = Window.partitionBy("chart_date", "url", "fetched_at").orderBy("html")
    numbered = P.nonempty(grid_pages).withColumn("version", F.dense_rank().over(same_fetch))
    rows = P.grid_rows(P.parse_grid_pages(numbered, ["version"]), ["version"]).where(F.col("rank").between(1, max_rank))
    page = F.struct("fetched_at", "url", "version")
    chosen = rows.groupBy("chart_date").agg(F.max(page).alias("page"))
    kept = rows.withColumn("page", page).join(chosen, ["chart_date", "page"])
    return first_by(P.conform_source_rows(kept), ["date", "rank"], ["row_pos"]).select(
        "date", "rank", "title", *MEASURES)


def page_days(web_pages: DataFrame, grid_pages: DataFrame, formats: dict | None = None,
              max_rank: int = 10) -> tuple[DataFrame, DataFrame]:
    """Chart rows of all days that a page states, and the rows of the weekend articles by Sunday."""
    sunday = F.when(P.is_weekend_href(F.col("url")), P.weekend_link_sunday(F.col("url")))
    snaps = P.latest_page_snapshots(web_pages).where(
        P.daily_link_date(F.col("url")).isNotNull() | (D.iso_weekday(sunday) == 7))
    parsed = P.persisted_parse(snaps.select("url", "fetched_at", "html"))
    lines = P.chart_entries(parsed, formats).persist()  # filters moved below the parsing would make it too long to compile
    daily = P.daily_link_date(F.col("url")).isNotNull()
    entries = P.prose_match_override(lines.where(daily), P.prose_figures(P.prose_titles(parsed.where(daily))))
    articles = _one_page_a_day(entries.withColumn("date", P.daily_link_date(F.col("url"))), max_rank)
    articles = articles.withColumn("source", F.lit(P.ARTICLE_SOURCE_NAME))
    grid = latest_grid_rows(grid_pages, max_rank).withColumn("source", F.lit(P.GRID_SOURCE_NAME))
    charted = P.source_failover(articles, grid).drop("fallback")

    totals = lines.where(~daily & F.col("gross_eur").isNotNull())
    empty = {name: F.lit(None).cast("long") for name in MEASURES if name not in totals.columns}
    return charted, _one_page_a_day(totals.withColumns({"date": sunday, **empty}), max_rank)


def days_before_sunday(charted: DataFrame) -> DataFrame:
    """Thursday to Saturday rows with the Sunday that closes their weekend."""
    weekday = D.iso_weekday("date")
    return charted.where(weekday.between(4, 6)).withColumn("sunday", F.date_add("date", 7 - weekday))


def rebuilt_sundays(charted: DataFrame, weekends: DataFrame) -> DataFrame:
    """Sundays without a page of their own, as weekend totals minus the three days before.

    All three days must have rows. Films are matched by lower-cased title; one
    that the days lack keeps its whole total, and no gross falls below zero.
    """
    before = days_before_sunday(charted)
    complete = before.groupBy("sunday").agg(F.count_distinct("date").alias("days")).where("days = 3")
    saturday = F.when(D.iso_weekday("date") == 6, F.col("cinemas"))
    films = before.groupBy("sunday", F.lower("title").alias("film")).agg(
        F.sum("gross_eur").alias("earned"), F.max(saturday).alias("screens"))
    open_days = (weekends.join(charted.select("date").distinct(), "date", "left_anti").withColumnRenamed("date", "sunday")
                 .join(complete.select("sunday"), "sunday").withColumn("film", F.lower("title")))
    gross = F.greatest(F.col("gross_eur") - F.coalesce("earned", F.lit(0)), F.lit(0))
    return open_days.join(films, ["sunday", "film"], "left").select(
        F.col("sunday").alias("date"), "rank", "title", gross.alias("gross_eur"),
        F.lit(None).cast("long").alias("admissions"), F.col("screens").alias("cinemas"),
        T.floor_ratio(gross, F.col("screens")).alias("avg_per_cinema_eur"), "total_gross_eur",
        F.lit(P.ARTICLE_SOURCE_NAME).alias("source"))


def chart_history(web_pages: DataFrame, grid_pages: DataFrame, formats: dict | None = None,
                  max_rank: int = 10) -> tuple[DataFrame, DataFrame]:
    """The complete chart, rebuilt Sundays marked, and the Sundays that stay open.

    An open Sunday lies between the first and last day of the chart. It comes
    with whether it has a weekend article and which of the three days before
    it have no rows.
    """
    charted, weekends = page_days(web_pages, grid_pages, formats, max_rank)
    charted, weekends = charted.persist(), weekends.persist()
    sundays = rebuilt_sundays(charted, weekends)
    chart = (charted.withColumn("rebuilt", F.lit(False)).unionByName(sundays.withColumn("rebuilt", F.lit(True)))
             .select(*P.RAW_CHART_COLUMNS, "rebuilt"))

    span = charted.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("sunday")).where(D.iso_weekday("sunday") == 7)
    present = days_before_sunday(charted).groupBy("sunday").agg(F.collect_set("date").alias("present"))
    wanted = F.array(*[F.date_sub("sunday", n) for n in (3, 2, 1)])
    articles = weekends.select(F.col("date").alias("sunday")).distinct().withColumn("article", F.lit(True))
    still_open = (days.join(chart.select(F.col("date").alias("sunday")).distinct(), "sunday", "left_anti")
                  .join(present, "sunday", "left").join(articles, "sunday", "left")
                  .select("sunday", F.coalesce("article", F.lit(False)).alias("has_weekend_article"),
                          F.array_except(wanted, F.coalesce("present", F.array().cast("array<date>"))).alias("missing_days")))
    return chart, still_open
