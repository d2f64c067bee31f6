"""Operators over raw chart lines: cleaning, keys, de-duplication, KPIs, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as T
from marquee.operators import contracts as C
from marquee.operators.common import first_by

MEASURES = ("gross_eur", "admissions", "cinemas", "avg_per_cinema_eur", "total_gross_eur")
CHART_COLUMNS = ("date", "rank", "title") + MEASURES + ("source",)


def cast_chart(chart_csv: DataFrame) -> DataFrame:
    """Raw chart text cast to the chart contract, value by value."""
    return C.contract_cast(chart_csv, C.RAW_CHART)


def clean_numeric_columns(chart_csv: DataFrame) -> DataFrame:
    """Italian-formatted measure text to integers (``'€ 1.582.721'`` is 1582721)."""
    return chart_csv.select(
        "file_name", "line_no",
        *[T.italian_whole_number(F.col(m)).alias(m) for m in MEASURES])


def clean_date_columns(chart_csv: DataFrame) -> DataFrame:
    """Chart date text to ISO text and to a real calendar date."""
    iso = T.day_month_year_to_iso(F.col("date"))
    return chart_csv.select("file_name", "line_no", iso.alias("iso_text"),
                            T.iso_date(iso).alias("date"))


def title_join_keys(chart_csv: DataFrame) -> DataFrame:
    """Distinct raw titles with their metadata join key."""
    titles = chart_csv.where(F.col("title").isNotNull()).select("title").distinct()
    return titles.select("title", T.title_norm("title").alias("title_norm"))


def title_match_keys(chart_csv: DataFrame) -> DataFrame:
    """Distinct raw titles (null included) with the punctuation-free match key."""
    titles = chart_csv.select("title").distinct()
    return titles.select("title", T.title_match_key("title").alias("match_key"))


def distinct_titles(chart_csv: DataFrame) -> DataFrame:
    """Raw spellings grouped by normalised title: one catalog lookup per film.

    Rows are counted per raw title first, so the second grouping only sees one
    row per spelling.
    """
    per_title = (chart_csv.where(F.col("title").isNotNull())
                 .groupBy("title").agg(F.count("*").alias("n")))
    grouped = (per_title.withColumn("title_norm", T.title_norm("title"))
               .groupBy("title_norm")
               .agg(F.sort_array(F.collect_list("title")).alias("spellings"),
                    F.sum("n").alias("rows")))
    return grouped.select("title_norm", F.get("spellings", 0).alias("first_title"),
                          "spellings", F.col("rows").cast("long"))


def dedup_chart_rows(cast: DataFrame) -> DataFrame:
    """First row per (date, rank, title) in order of written_at, file_name, line_no."""
    first = first_by(cast, ["date", "rank", "title"], ["written_at", "file_name", "line_no"])
    return first.select("file_name", "line_no", *CHART_COLUMNS)


def ordered_chart(chart: DataFrame) -> DataFrame:
    """A chart ordered by date, then rank, nulls last."""
    return chart.orderBy(F.asc_nulls_last("date"), F.asc_nulls_last("rank"))


def chart_quality_filter(cast: DataFrame, max_rank: int = 10, check_gross: bool = True) -> DataFrame:
    """Plausible rows only: rank 1 to ``max_rank``, gross absent or non-negative."""
    keep = F.col("rank").between(1, max_rank)
    if check_gross:
        keep = keep & (F.col("gross_eur").isNull() | (F.col("gross_eur") >= 0))
    return cast.where(keep)


PRESETS = ("yesterday", "this-week", "last-week", "this-month", "last-month")


def resolve_range(as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None,
                  preset: str | None = None):
    """Inclusive (start, end) from a preset relative to ``as_of`` or explicit dates.

    A preset wins over explicit dates. Missing explicit ends are open.
    """
    if preset is not None:
        if preset == "yesterday":
            d = as_of - dt.timedelta(days=1)
            return d, d
        monday = as_of - dt.timedelta(days=as_of.weekday())
        if preset == "this-week":
            return monday, as_of
        if preset == "last-week":
            return monday - dt.timedelta(days=7), monday - dt.timedelta(days=1)
        first = as_of.replace(day=1)
        if preset == "this-month":
            return first, as_of
        if preset == "last-month":
            last_prev = first - dt.timedelta(days=1)
            return last_prev.replace(day=1), last_prev
        raise ValueError(f"unknown preset {preset!r}; use one of {PRESETS}")
    return start, end


def date_range_filter(cast: DataFrame, as_of: dt.date, start=None, end=None, preset=None) -> DataFrame:
    """Rows whose date lies in the inclusive range; null dates drop."""
    lo, hi = resolve_range(as_of, start, end, preset)
    keep = F.col("date").isNotNull()
    if lo is not None:
        keep = keep & (F.col("date") >= F.lit(lo))
    if hi is not None:
        keep = keep & (F.col("date") <= F.lit(hi))
    return cast.where(keep)


def daily_market_kpis(chart: DataFrame) -> DataFrame:
    """Per non-null date: totals, distinct normalised titles and the two cent ratios.

    A single partial-then-final aggregation; the distinct title count is kept
    exact with ``count(DISTINCT)``.
    """
    agg = (chart.where(F.col("date").isNotNull())
           .groupBy("date")
           .agg(F.coalesce(F.sum("gross_eur"), F.lit(0)).cast("long").alias("gross_total_eur"),
                F.coalesce(F.sum("admissions"), F.lit(0)).cast("long").alias("admissions_total"),
                F.coalesce(F.sum("cinemas"), F.lit(0)).cast("long").alias("cinemas_total"),
                F.countDistinct(T.title_norm("title")).alias("unique_titles")))
    return with_kpi_ratios(agg)


def with_kpi_ratios(totals: DataFrame) -> DataFrame:
    return totals.withColumns({
        "avg_ticket_price_eur": T.cents_ratio("gross_total_eur", "admissions_total"),
        "avg_gross_per_cinema_eur": T.cents_ratio("gross_total_eur", "cinemas_total"),
    })


def kpi_consistency_check(kpis: DataFrame) -> DataFrame:
    """Stored KPI rows whose ratios disagree with their own totals, or that are implausible."""
    price = T.cents_ratio("gross_total_eur", "admissions_total")
    per_cinema = T.cents_ratio("gross_total_eur", "cinemas_total")
    rules = F.array_compact(F.array(
        F.when(~F.col("avg_ticket_price_eur").eqNullSafe(price), F.lit("avg_ticket_price_eur")),
        F.when(~F.col("avg_gross_per_cinema_eur").eqNullSafe(per_cinema), F.lit("avg_gross_per_cinema_eur")),
        F.when(F.col("unique_titles") < 1, F.lit("unique_titles")),
        F.when(F.col("gross_total_eur") < 0, F.lit("gross_total_eur")),
    ))
    return kpis.select("date", F.explode(rules).alias("rule"))


def rows_per_date_check(chart: DataFrame, min_rows: int = 1, max_rows: int = 10) -> DataFrame:
    """(date, source) pairs whose row count is out of bounds, empty days included.

    Every day from the least to the greatest date is considered; a day with no
    rows reports source null and 0 rows.
    """
    dated = chart.where(F.col("date").isNotNull())
    counts = dated.groupBy("date", "source").agg(F.count("*").alias("rows"))
    bounds = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    empty = (days.join(counts.select("date").distinct(), "date", "left_anti")
             .select("date", F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("rows")))
    allrows = counts.unionByName(empty)
    return allrows.where((F.col("rows") < min_rows) | (F.col("rows") > max_rows))


def freshness_check(cast: DataFrame, max_delay_hours: int = 48) -> DataFrame:
    """Chart dates first written more than ``max_delay_hours`` after the day ended."""
    per_date = (cast.where(F.col("date").isNotNull())
                .groupBy("date").agg(F.min("written_at").alias("first_written")))
    day_end = F.date_add("date", 1).cast("timestamp_ntz")
    delay = F.timestamp_diff("HOUR", day_end, F.col("first_written")).cast("long")
    return (per_date.withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > max_delay_hours))


SOURCE_KEYS = (("CINEGURU", 1), ("CINETEL", 2))
DEFAULT_SOURCE_KEY = 1


def resolve_source_keys(chart_csv: DataFrame, sources=SOURCE_KEYS, default_key: int = DEFAULT_SOURCE_KEY) -> DataFrame:
    """Source name to source key: trimmed, any case; blank gives the default.

    An unknown name fails the job and names the value.
    """
    name = F.upper(T.strip_ws("source"))
    lookup = F.create_map(*[x for n, k in sources for x in (F.lit(n), F.lit(k).cast("long"))])
    blank = F.col("source").isNull() | (name == "")
    key = (F.when(blank, F.lit(default_key).cast("long"))
           .when(F.try_element_at(lookup, name).isNotNull(), F.try_element_at(lookup, name))
           .otherwise(F.raise_error(F.concat(F.lit("unknown chart source: "), F.col("source"))).cast("long")))
    keyed = chart_csv.select("file_name", "line_no", key.alias("source_key"), blank.alias("defaulted"))
    return keyed.where(F.col("source_key").isNotNull())  # checks every row even if no one reads the column
