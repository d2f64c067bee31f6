"""The date dimension: calendar attributes, holidays and cinema weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import dates as D

DIM_DATE_COLUMNS = (
    "date_key", "full_date", "year", "quarter", "month", "month_name_it", "week_number",
    "day_of_week", "is_weekend", "is_holiday", "holiday_name", "season", "cinema_week",
)


def fact_days(fact: DataFrame) -> DataFrame:
    """Every day from the least to the greatest fact date, inclusive.

    The bounds come from one global aggregate; the explode yields one row per
    day of the span, which is bounded by the calendar, not by the fact table.
    """
    bounds = fact.select(D.date_from_key("date_key").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))


def days_between(spark, start, end) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))


def calendar_attributes(days: DataFrame) -> DataFrame:
    """Calendar dimension rows for a DataFrame of ``full_date`` values."""
    d = F.col("full_date")
    hol = D.holiday_name(d)
    return days.select(
        D.key_from_date(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        D.month_name_it(F.month(d)).alias("month_name_it"),
        F.weekofyear(d).alias("week_number"),
        D.iso_weekday(d).alias("day_of_week"),
        (D.iso_weekday(d) >= 6).alias("is_weekend"),
        hol.isNotNull().alias("is_holiday"),
        hol.alias("holiday_name"),
        D.season_it(F.month(d)).alias("season"),
        D.cinema_week(d).alias("cinema_week"),
    )


def calendar_dimension(fact: DataFrame) -> DataFrame:
    """One calendar row per day of the fact table's date span."""
    return calendar_attributes(fact_days(fact))


def extend_calendar(existing: DataFrame | None, new_rows: DataFrame):
    """Insert only date keys not yet present; return (next dimension, inserted rows).

    ``inserted`` is the exact set of new keys, so its count is the true number
    of inserted rows.
    """
    if existing is None:
        return new_rows, new_rows
    inserted = new_rows.join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(inserted), inserted


def holiday_flags(fact: DataFrame) -> DataFrame:
    days = fact_days(fact)
    hol = D.holiday_name("full_date")
    return days.select("full_date", hol.isNotNull().alias("is_holiday"), hol.alias("holiday_name"))


def cinema_weeks(fact: DataFrame) -> DataFrame:
    days = fact_days(fact)
    return days.select("full_date", D.week_start_thursday("full_date").alias("week_start"),
                       D.cinema_week("full_date").alias("cinema_week"))
