"""Analytics and checks over the stored daily facts and the film dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators.common import first_by, smallest_k

FACT_KEY = ("date_key", "film_key", "source_key")
ARTICLE_SOURCE = 1
GRID_SOURCE = 2


def with_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("date", D.date_from_key("date_key"))


def per_cinema_average(fact: DataFrame) -> DataFrame:
    """Gross per cinema recomputed for every fact; ``differs`` flags the stored value."""
    facts = fact
    avg = T.floor_ratio("gross_eur", "cinemas")
    return facts.select(*FACT_KEY, avg.alias("avg_per_cinema_eur"),
                        (~F.col("avg_per_cinema_eur").eqNullSafe(avg)).alias("differs"))


def kpi_ratios(fact: DataFrame) -> DataFrame:
    """Per stored day, all sources: totals and the two cent-rounded ratios."""
    totals = (fact.groupBy("date_key")
              .agg(F.coalesce(F.sum("gross_eur"), F.lit(0)).cast("long").alias("gross_total_eur"),
                   F.coalesce(F.sum("admissions"), F.lit(0)).cast("long").alias("admissions_total"),
                   F.coalesce(F.sum("cinemas"), F.lit(0)).cast("long").alias("cinemas_total")))
    return totals.withColumns({
        "avg_ticket_price_eur": T.cents_ratio("gross_total_eur", "admissions_total"),
        "avg_gross_per_cinema_eur": T.cents_ratio("gross_total_eur", "cinemas_total"),
    })


def peak_rank(fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Best rank, the first date at that rank, and distinct chart days per film."""
    # Bounds as yyyymmdd integers on date_key, so the range reaches the Parquet scan.
    if start is not None:
        fact = fact.where(F.col("date_key") >= int(start.strftime("%Y%m%d")))
    if end is not None:
        fact = fact.where(F.col("date_key") <= int(end.strftime("%Y%m%d")))
    facts = with_date(fact)
    best = F.min(F.struct("rank", "date"))
    return (facts.where(F.col("rank").isNotNull())
            .groupBy("film_key")
            .agg(best.alias("b"), F.countDistinct("date_key").alias("chart_days"))
            .select("film_key", F.col("b.rank").alias("best_rank"), F.col("b.date").alias("first_best"),
                    "chart_days"))


def missing_days(fact: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Days from ``as_of - days`` to ``as_of - 1`` that have no fact of any source."""
    spark = fact.sparkSession
    window = spark.range(1).select(F.explode(F.sequence(
        F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))).alias("date"))
    present = fact.select(D.date_from_key("date_key").alias("date")).distinct()
    return window.join(present, "date", "left_anti")


def cumulative_gross_drops(fact: DataFrame) -> DataFrame:
    """Facts whose running total is below the previous non-null total of the same film and source.

    The window partitions by (film, source); a partition holds at most one row
    per calendar day of the span, so no partition outgrows the calendar.
    """
    facts = fact.where(F.col("total_gross_eur").isNotNull())
    w = Window.partitionBy("film_key", "source_key").orderBy("date_key")
    prev = facts.select("film_key", "source_key", "date_key", "total_gross_eur",
                        F.lag("date_key").over(w).alias("prev_date_key"),
                        F.lag("total_gross_eur").over(w).alias("prev_total"))
    return prev.where(F.col("total_gross_eur") < F.col("prev_total")).select(
        "film_key", "source_key", "date_key", "prev_date_key", "total_gross_eur", "prev_total")


def daily_coverage_stats(fact: DataFrame, dim_film: DataFrame, samples: int = 3) -> DataFrame:
    """Per stored day: rows, gross, rows with a cinema count and the first titles by code point."""
    facts = fact
    stats = facts.groupBy("date_key").agg(
        F.count("*").alias("rows"),
        F.sum("gross_eur").cast("long").alias("gross_total"),
        F.count_if(F.col("cinemas").isNotNull() & (F.col("cinemas") != 0)).alias("with_cinemas"))
    titled = facts.join(dim_film.select("film_key", "title_cineguru"), "film_key")
    sampled = smallest_k(titled, ["date_key"], "title_cineguru", samples, out="sample_titles")
    return (stats.join(sampled, "date_key", "left")
            .select("date_key", "rows", "gross_total", "with_cinemas",
                    F.coalesce("sample_titles", F.array().cast("array<string>")).alias("sample_titles")))


def preferred_source_rows(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """One fact per (day, lower-cased film title): grid source first, then lowest film key.

    Uses an aggregate pick, not a window, so a day with many facts is reduced
    before the shuffle. All fact columns are kept, plus ``film_id``.
    """
    films = dim_film.select("film_key", "film_id", F.lower("title_cineguru").alias("title_lower"))
    joined = fact.join(films, "film_key")
    priority = (F.when(F.col("source_key") == GRID_SOURCE, 0)
                .when(F.col("source_key") == ARTICLE_SOURCE, 1).otherwise(2))
    ranked = joined.withColumn("_priority", priority)
    picked = first_by(ranked, ["date_key", "title_lower"], ["_priority", "film_key"])
    return picked.drop("_priority")


PREFERRED_COLUMNS = ("date_key", "title_lower", "film_key", "source_key", "gross_eur", "cinemas")


def calendar_rollups(preferred: DataFrame) -> DataFrame:
    """Gross and admissions by cinema week, weekend flag and season, in one shuffle.

    Each fact is tagged with its three (grouping, key) pairs and the pairs are
    aggregated together.
    """
    facts = with_date(preferred).where(F.col("date").isNotNull())
    tags = F.array(
        F.struct(F.lit("week").alias("g"), F.date_format(D.week_start_thursday("date"), "yyyy-MM-dd").alias("k")),
        F.struct(F.lit("weekend").alias("g"),
                 F.when(D.iso_weekday("date") >= 6, "true").otherwise("false").alias("k")),
        F.struct(F.lit("season").alias("g"), D.season_it(F.month("date")).alias("k")),
    )
    tagged = facts.select("date_key", "gross_eur", "admissions", F.explode(tags).alias("t"))
    return (tagged.groupBy(F.col("t.g").alias("grouping"), F.col("t.k").alias("group_key"))
            .agg(F.coalesce(F.sum("gross_eur"), F.lit(0)).cast("long").alias("gross"),
                 F.coalesce(F.sum("admissions"), F.lit(0)).cast("long").alias("admissions"),
                 F.countDistinct("date_key").alias("days")))


def film_run_summary(preferred: DataFrame) -> DataFrame:
    """Per film (all versions): first and last day, days, summed gross, last running total."""
    facts = with_date(preferred)
    has_total = F.col("total_gross_eur").isNotNull()
    last_total = F.max_by(F.when(has_total, F.col("total_gross_eur")),
                          F.when(has_total, F.struct("date_key", "source_key")))
    return (facts.groupBy("film_id")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"),
                 F.countDistinct("date_key").alias("days"),
                 F.sum("gross_eur").cast("long").alias("gross_sum"),
                 last_total.alias("last_total")))


def facts_with_distributor(preferred: DataFrame, dim_film: DataFrame, dim_distributor: DataFrame) -> DataFrame:
    """Preferred facts with the name of the distributor valid on each fact's date.

    The version lookup is an equi-join on ``film_id`` with a range filter; a
    film has a handful of versions, so the join does not fan out. No valid
    version, no distributor or an unknown key gives 'unknown'.
    """
    facts = with_date(preferred).select("date_key", "title_lower", "film_id", "date", "gross_eur")
    versions = dim_film.select("film_id", "distributor_key", "valid_from", "valid_to")
    cond = ((facts.film_id == versions.film_id) & (facts.date >= versions.valid_from)
            & (facts.date <= versions.valid_to))
    matched = (facts.join(versions, cond, "left")
               .groupBy("date_key", "title_lower")
               .agg(F.first(facts.film_id).alias("film_id"), F.first("date").alias("date"),
                    F.first("gross_eur").alias("gross_eur"),
                    F.max_by("distributor_key", "valid_from").alias("distributor_key")))
    return (matched.join(dim_distributor.select("distributor_key", "name"), "distributor_key", "left")
            .withColumn("distributor", F.coalesce("name", F.lit("unknown")))
            .withColumn("week_start", D.week_start_thursday("date")))


def distributor_weekly_share(preferred: DataFrame, dim_film: DataFrame, dim_distributor: DataFrame) -> DataFrame:
    """Each distributor's share of weekly gross, by the film version valid on the fact's date."""
    named = facts_with_distributor(preferred, dim_film, dim_distributor)
    weekly = (named.groupBy("week_start", "distributor")
              .agg(F.sum("gross_eur").cast("long").alias("gross")))
    total = F.sum("gross").over(Window.partitionBy("week_start"))
    return weekly.withColumn("share", F.when(total != 0, F.col("gross") / total))


def distributor_film_count(preferred: DataFrame, dim_film: DataFrame, dim_distributor: DataFrame) -> DataFrame:
    """Films each distributor has in the chart per cinema week, and their chart days.

    A film whose distributor changes within a week counts for both.
    """
    named = facts_with_distributor(preferred, dim_film, dim_distributor)
    return (named.groupBy("week_start", "distributor")
            .agg(F.countDistinct("film_id").cast("long").alias("films"),
                 F.count("*").cast("long").alias("film_days")))


def source_disagreement(fact: DataFrame) -> DataFrame:
    """Same day and film in both sources, where gross or rank differ."""
    facts = fact
    art = facts.where(F.col("source_key") == ARTICLE_SOURCE).select(
        "date_key", "film_key", F.col("rank").alias("rank_article"), F.col("gross_eur").alias("gross_article"))
    grid = facts.where(F.col("source_key") == GRID_SOURCE).select(
        "date_key", "film_key", F.col("rank").alias("rank_grid"), F.col("gross_eur").alias("gross_grid"))
    pairs = art.join(grid, ["date_key", "film_key"])
    differ = (~F.col("rank_article").eqNullSafe(F.col("rank_grid"))) | \
             (~F.col("gross_article").eqNullSafe(F.col("gross_grid")))
    diff = F.col("gross_grid") - F.col("gross_article")
    return pairs.where(differ).select(
        "date_key", "film_key", "rank_article", "rank_grid", diff.alias("gross_diff"),
        F.when(F.col("gross_article") != 0, diff / F.col("gross_article")).alias("rel_diff"))


def star_weekday_rows(fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Thursday, Friday and Saturday facts with the Sunday that closes their weekend."""
    facts = with_date(fact).where(D.iso_weekday("date").isin(4, 5, 6))
    films = dim_film.select("film_key", F.col("title_cineguru").alias("title"))
    return facts.join(films, "film_key").select(
        D.next_sunday("date").alias("sunday"), F.col("date").alias("row_date"), "film_key", "source_key",
        "title", "gross_eur", "cinemas")


def weekday_partials(preferred: DataFrame) -> DataFrame:
    """Per Sunday and lower-cased title: Thursday-to-Saturday gross and Saturday's cinemas."""
    facts = with_date(preferred).where(D.iso_weekday("date").isin(4, 5, 6))
    is_sat = D.iso_weekday("date") == 6
    return (facts.groupBy(D.next_sunday("date").alias("sunday"), "title_lower")
            .agg(F.sum(F.coalesce("gross_eur", F.lit(0))).cast("long").alias("gross_thu_sat"),
                 F.max(F.when(is_sat, F.col("cinemas"))).alias("sat_cinemas"),
                 F.count("*").cast("int").alias("days")))


def sundays_to_rebuild(fact: DataFrame, sundays=None) -> DataFrame:
    """Sundays in the fact span (or given ones) and whether they lack a grid fact."""
    spark = fact.sparkSession
    if sundays is None:
        bounds = fact.select(D.date_from_key("date_key").alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi"))
        days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("sunday"))
        days = days.where(D.iso_weekday("sunday") == 7)
    else:
        bad = [d for d in sundays if d.isoweekday() != 7]
        if bad:
            raise ValueError(f"not a Sunday: {bad[0].isoformat()}")
        days = spark.createDataFrame([(d,) for d in sorted(set(sundays))], "sunday date")
    grid_days = (fact.where(F.col("source_key") == GRID_SOURCE)
                 .select(D.date_from_key("date_key").alias("sunday")).distinct()
                 .withColumn("_grid", F.lit(True)))
    return (days.join(grid_days, "sunday", "left")
            .select("sunday", F.col("_grid").isNull().alias("rebuild")))


def sunday_preflight(rebuild: DataFrame, fact: DataFrame) -> DataFrame:
    """For each Sunday to rebuild, the days Thursday to Saturday without any fact."""
    todo = rebuild.where("rebuild").select("sunday")
    days = todo.select("sunday", F.explode(F.sequence(F.date_sub("sunday", 3), F.date_sub("sunday", 1))).alias("day"))
    present = fact.select(D.date_from_key("date_key").alias("day")).distinct()
    gaps = days.join(present, "day", "left_anti").groupBy("sunday").agg(
        F.sort_array(F.collect_list("day")).alias("missing"))
    out = todo.join(gaps, "sunday", "left").select(
        "sunday", F.coalesce("missing", F.array().cast("array<date>")).alias("missing"))
    return out.withColumn("blocked", F.size("missing") > 0)


def films_to_enrich(dim_film: DataFrame) -> DataFrame:
    """Current film versions without a catalog id, in key order."""
    return (dim_film.where(F.col("is_current") & F.col("tmdb_id").isNull())
            .select("film_key", "title_cineguru").orderBy("film_key"))


def warehouse_integrity_checks(dim_film: DataFrame, fact: DataFrame, dim_distributor: DataFrame,
                               dim_genre: DataFrame) -> DataFrame:
    """Key, reference, range and one-current-version violations across the star tables."""
    def key_text(*cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])

    def tag(df, check, table, *cols):
        return df.select(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                         key_text(*cols).alias("key_text"))

    def repeats(df, cols):
        return df.groupBy(*cols).count().where("count > 1")

    parts = [
        tag(repeats(dim_film, ["film_key"]), "duplicate_key", "dim_film", "film_key"),
        tag(repeats(fact, list(FACT_KEY)), "duplicate_key", "fact_box_office_daily", *FACT_KEY),
        tag(repeats(dim_distributor, ["distributor_key"]), "duplicate_key", "dim_distributor", "distributor_key"),
        tag(repeats(dim_genre, ["genre_key"]), "duplicate_key", "dim_genre", "genre_key"),
        tag(fact.join(dim_film.select("film_key"), "film_key", "left_anti"),
            "orphan_film_key", "fact_box_office_daily", *FACT_KEY),
        tag(fact.where(~F.coalesce(F.col("source_key").isin(ARTICLE_SOURCE, GRID_SOURCE), F.lit(False))),
            "unknown_source_key", "fact_box_office_daily", *FACT_KEY),
        tag(dim_film.where(F.col("distributor_key").isNotNull())
            .join(dim_distributor.select("distributor_key"), "distributor_key", "left_anti"),
            "orphan_distributor_key", "dim_film", "film_key"),
        tag(fact.where(~F.coalesce(F.col("rank").between(1, 10), F.lit(False))),
            "rank_out_of_range", "fact_box_office_daily", *FACT_KEY),
        tag(fact.where(F.col("gross_eur").isNull() | (F.col("gross_eur") < 0)),
            "gross_out_of_range", "fact_box_office_daily", *FACT_KEY),
        tag(fact.where(D.date_from_key("date_key").isNull()),
            "invalid_date_key", "fact_box_office_daily", *FACT_KEY),
        tag(repeats(dim_film.where(F.col("is_current") & F.col("tmdb_id").isNotNull()), ["tmdb_id"]),
            "multiple_current_per_tmdb_id", "dim_film", "tmdb_id"),
        tag(repeats(dim_film.where(F.col("is_current")), ["film_id"]),
            "multiple_current_per_film_id", "dim_film", "film_id"),
        tag(dim_film.where(F.col("valid_to") < F.col("valid_from")),
            "valid_to_before_valid_from", "dim_film", "film_key"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def film_weekly_holdover(preferred: DataFrame) -> DataFrame:
    """Gross per film and cinema week against the film's previous week.

    ``preferred`` holds preferred_source_rows (one fact per day and title, with
    ``film_id``). Weeks run Thursday to Wednesday. ``prev_gross`` is the gross
    of the week right before, null when the film did not chart then;
    ``holdover`` is gross over ``prev_gross``, null without one or when it is 0.
    Days are summed into weeks before the window, so the per-film window sees
    one row per charted week however many facts a film has.
    """
    weekly = (with_date(preferred)
              .groupBy("film_id", D.week_start_thursday("date").alias("week_start"))
              .agg(F.sum("gross_eur").cast("long").alias("gross"),
                   F.countDistinct("date_key").cast("long").alias("days")))
    w = Window.partitionBy("film_id").orderBy("week_start")
    consecutive = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    prev = F.when(consecutive, F.lag("gross").over(w))
    out = weekly.select("film_id", "week_start", "gross", "days", prev.alias("prev_gross"))
    ratio = F.when(F.col("prev_gross") != 0, F.col("gross") / F.col("prev_gross"))
    return out.withColumn("holdover", ratio)


# Days around a holiday that share its weekday: one to four weeks before and after.
UPLIFT_OFFSETS = (-28, -21, -14, -7, 7, 14, 21, 28)


def holiday_uplift(preferred: DataFrame, holidays: DataFrame) -> DataFrame:
    """Market gross on each public holiday against the same weekday in the weeks around it.

    ``holidays`` holds holiday_flags rows (full_date, is_holiday, holiday_name).
    Daily gross sums the preferred facts of the day. The baseline is the mean
    daily gross of the days 7, 14, 21 and 28 days before and after that have
    facts and are not holidays; ``uplift`` is gross over baseline, null without
    a baseline or when it is 0. Holidays without facts give no row.
    """
    daily = with_date(preferred).groupBy("date").agg(F.sum("gross_eur").cast("long").alias("gross"))
    hol = holidays.where(F.col("is_holiday")).select(F.col("full_date").alias("date"), "holiday_name")
    on_day = hol.join(daily, "date")
    offsets = F.array(*[F.lit(k) for k in UPLIFT_OFFSETS])
    around = on_day.select("date", F.explode(offsets).alias("k")).select(
        "date", F.date_add("date", F.col("k")).alias("other"))
    plain = daily.join(hol.select("date"), "date", "left_anti").select(
        F.col("date").alias("other"), F.col("gross").alias("other_gross"))
    base = around.join(plain, "other").groupBy("date").agg(
        F.avg("other_gross").alias("baseline"), F.count("*").cast("long").alias("baseline_days"))
    out = on_day.join(base, "date", "left")
    return out.select(
        "date", "holiday_name", "gross", "baseline",
        F.coalesce("baseline_days", F.lit(0).cast("long")).alias("baseline_days"),
        F.when(F.col("baseline") != 0, F.col("gross") / F.col("baseline")).alias("uplift"))
