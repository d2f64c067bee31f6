"""Tables for reports: the flat daily mart, weeks against the year before, opening weekends.

All start from ``preferred_source_rows``: one fact per day and film title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.operators.facts import with_date

MART_COLUMNS = ("full_date", "film_key", "film_id", "title", "rank", "gross_eur", "admissions", "cinemas", "distributor",
                "director", "genre", "week_start", "season", "holiday_name", "run_day")


def _film_details(dim_film: DataFrame, dim_distributor: DataFrame, dim_genre: DataFrame, bridge: DataFrame) -> DataFrame:
    """One row per film: its versions with their distributor, and director and genre of the current version."""
    names = dim_distributor.groupBy("distributor_key").agg(F.min("name").alias("name"))
    version = F.struct("film_key", "valid_from", "valid_to", "name")
    versions = (dim_film.join(names, "distributor_key", "left").groupBy("film_id")
                .agg(F.array_sort(F.collect_list(version)).alias("versions")))
    current = (dim_film.where("is_current").groupBy("film_id")
               .agg(F.min(F.struct("film_key", "director")).alias("c")).select("film_id", "c.*"))
    genres = (bridge.where("is_primary").join(dim_genre.select("genre_key", "name_it"), "genre_key").groupBy("film_key")
              .agg(F.min_by("name_it", "genre_key").alias("genre")))
    return versions.join(current.join(genres, "film_key", "left").drop("film_key"), "film_id", "left")


def daily_film_mart(preferred: DataFrame, dim_film: DataFrame, dim_distributor: DataFrame, dim_genre: DataFrame,
                    bridge: DataFrame) -> DataFrame:
    """Every charted film and day with distributor, director, genre, calendar and day of run.

    Films are looked up in a table with one row each, so no join repeats a
    fact. The distributor is that of the version valid on the day, 'unknown'
    without one. ``run_day`` counts from the film's first charted day, gaps
    included.
    """
    facts = with_date(preferred).withColumnRenamed("date", "full_date")
    titles = dim_film.select("film_key", F.col("title_cineguru").alias("title"))
    day = F.col("full_date")
    valid = F.filter("versions", lambda v: day.between(v["valid_from"], v["valid_to"]))
    first_day = F.min("full_date").over(Window.partitionBy("film_id"))
    return (facts.join(titles, "film_key").join(_film_details(dim_film, dim_distributor, dim_genre, bridge), "film_id")
            .withColumns({"distributor": F.coalesce(F.get(valid, 0)["name"], F.lit("unknown")),
                          "week_start": D.week_start_thursday(day), "season": D.season_it(F.month(day)),
                          "holiday_name": D.holiday_name(day), "run_day": (F.date_diff(day, first_day) + 1).cast("long")})
            .select(*MART_COLUMNS))


def year_over_year_weeks(preferred: DataFrame) -> DataFrame:
    """Gross of each cinema week and of the year so far, against the same week number a year before.

    A week belongs to the ISO year of its opening Thursday. Days are summed
    into weeks first, so what follows handles 53 rows a year at most. Weeks
    without a fact have no row, but the running totals reach over them.
    """
    start = D.week_start_thursday("date")
    weeks = (with_date(preferred).groupBy(start.alias("week_start"))
             .agg(F.countDistinct("date_key").alias("days"), F.sum("gross_eur").cast("long").alias("gross"))
             .withColumns({"year": F.year("week_start"), "week": F.weekofyear("week_start")}))
    before = weeks.select((F.col("year") + 1).alias("year"), F.col("week").alias("_week"), F.col("gross").alias("_gross"))
    so_far = Window.partitionBy("year").orderBy("week")
    totals = weeks.withColumn("ytd_gross", F.sum("gross").over(so_far))
    compared = (totals.join(before, "year", "left").groupBy(*totals.columns)
                .agg(F.sum(F.when(F.col("_week") == F.col("week"), F.col("_gross"))).alias("prior_gross"),
                     F.sum(F.when(F.col("_week") <= F.col("week"), F.col("_gross"))).alias("prior_ytd_gross")))
    change = F.when(F.col("prior_gross") != 0, F.col("gross") / F.col("prior_gross") - 1)
    return compared.select("week_start", "year", "week", "days", "gross", "prior_gross", change.alias("change"),
                           "ytd_gross", "prior_ytd_gross")


def opening_weekends(preferred: DataFrame) -> DataFrame:
    """Each film's first weekend (Thursday to Sunday) in the chart, and how many times over its run earned it.

    All versions of a film count together. Films charted only from Monday to
    Wednesday have no row, and days before the opening don't count.
    """
    weekend = D.iso_weekday("date") >= 4
    weeks = (with_date(preferred).groupBy("film_id", D.week_start_thursday("date").alias("opening"))
             .agg(F.countDistinct(F.when(weekend, F.col("date_key"))).alias("days"),
                  F.coalesce(F.sum(F.when(weekend, F.col("gross_eur"))), F.lit(0)).alias("opening_gross"),
                  F.max(F.when(weekend, F.col("cinemas"))).alias("cinemas"), F.sum("gross_eur").alias("gross")))
    first = F.min(F.when(F.col("days") > 0, F.col("opening"))).over(Window.partitionBy("film_id"))
    run = weeks.withColumn("first", first).where(F.col("opening") >= F.col("first")).groupBy("film_id").agg(
        F.min_by(F.struct("opening", "days", "opening_gross", "cinemas"), "opening").alias("o"),
        F.sum("gross").cast("long").alias("run_gross"))
    return run.select("film_id", "o.*", "run_gross",
                      F.when(F.col("o.opening_gross") != 0, F.col("run_gross") / F.col("o.opening_gross")).alias("multiple"))
