"""Forecasts of each film's daily gross a week ahead, when cinemas settle the next week's screens.

A film's own past says most: its latest gross, its usual level and how long
ago both were. The weight of each is learned by a ridge regression on the
logarithm of the gross, so a forecast is right by factor, not by euro, and
small films count like large ones. Spark sums up the training facts; only the
handful of weights reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import dates as D

HORIZON = 7  # days between the last fact that a forecast may use and its day
SPLIT = dt.date(2025, 1, 1)


def film_days(preferred: DataFrame) -> DataFrame:
    """Dated facts per film with ``day`` as a number; a negative gross counts as 0."""
    date = D.date_from_key("date_key")
    return (preferred.select(date.alias("full_date"), "film_key", "film_id", F.greatest("gross_eur", F.lit(0)).alias("gross_eur"))
            .where(F.col("full_date").isNotNull()).withColumn("day", F.unix_date("full_date")))


def _past() -> dict[str, Column]:
    """What a forecast knows of a film, as aggregates of its facts. Of facts of one day the lowest key counts."""
    return {"latest": F.max(F.struct("day", (-F.col("film_key")).alias("order"), "gross_eur")),
            "level": F.avg(F.log1p("gross_eur")), "first_day": F.min("day")}


def _busy(day: Column) -> Column:
    """1 on Fridays, weekends and public holidays, when more people go to the cinema."""
    date = F.date_from_unix_date(day)
    return ((D.iso_weekday(date) >= 5) | D.holiday_name(date).isNotNull()).cast("double")


def _features() -> dict[str, Column]:
    day, latest = F.col("day"), F.col("latest.day")
    return {"latest_gross": F.log1p("latest.gross_eur"), "usual_gross": F.col("level"), "gap": F.log(day - latest),
            "age": F.log(day - F.col("first_day")), "busy": _busy(day), "was_busy": _busy(latest)}


def with_past(facts: DataFrame) -> DataFrame:
    """Facts whose film has one at least a week earlier, with what was known then. A film has few facts, one a day."""
    until = Window.partitionBy("film_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -HORIZON)
    return facts.select("*", *[x.over(until).alias(name) for name, x in _past().items()]).where(F.col("latest").isNotNull())


@dataclass
class GrossModel:
    """Weight of each feature; without anything to learn from, the latest gross is the forecast."""

    intercept: float
    weights: dict[str, float]

    def forecast(self) -> Column:
        total = F.lit(self.intercept)
        for name, value in _features().items():
            total += self.weights.get(name, 0.0) * value
        return F.expm1(F.greatest(total, F.lit(0.0)))


def fit(known: DataFrame) -> GrossModel:
    """Learn from the rows of ``with_past``."""
    names = list(_features())
    rows = known.select(*[x.alias(name) for name, x in _features().items()], F.log1p("gross_eur").alias("label"))
    if rows.isEmpty():
        return GrossModel(0.0, {"latest_gross": 1.0})
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    fitted = LinearRegression(solver="normal", regParam=0.01).fit(vectors)
    return GrossModel(float(fitted.intercept), dict(zip(names, map(float, fitted.coefficients))))


def forecast_film_gross(preferred: DataFrame, split: dt.date = SPLIT) -> DataFrame:
    """Forecasts for the facts from ``split`` on, beside their gross and the film's latest gross a week before.

    The weights come from earlier facts alone. ``preferred`` has one fact per
    day and film title, with ``film_id``.
    """
    facts = film_days(preferred)
    model = fit(with_past(facts.where(F.col("full_date") < F.lit(split))))
    return with_past(facts).where(F.col("full_date") >= F.lit(split)).select(
        "full_date", "film_key", "film_id", "gross_eur", F.col("latest.gross_eur").alias("naive_eur"),
        model.forecast().alias("forecast_eur"))


def next_week(preferred: DataFrame) -> DataFrame:
    """Forecasts for the 7 days after the last fact, for every film charted in the last 7 days.

    Nothing is held back here: weights and films' pasts come from all facts.
    """
    facts = film_days(preferred)
    model = fit(with_past(facts))
    last = facts.agg(F.max("day").alias("last_day"))
    films = facts.groupBy("film_id").agg(*[x.alias(name) for name, x in _past().items()])
    return (films.join(last, F.col("latest.day") > F.col("last_day") - HORIZON)
            .withColumn("day", F.explode(F.sequence(F.col("last_day") + 1, F.col("last_day") + HORIZON)))
            .select(F.date_from_unix_date("day").alias("full_date"), (-F.col("latest.order")).alias("film_key"), "film_id",
                    model.forecast().alias("forecast_eur")))
