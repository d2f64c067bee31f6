"""Forecasts: which facts they may use, and how good they are."""

import datetime as dt
import math
import os
import random

import pytest

from marquee.operators.forecast import SPLIT, forecast_film_gross, next_week
from marquee.plans import queries as Q

FACT = "date_key int, film_key long, film_id long, gross_eur long"


def made_up_facts(days=160, start=dt.date(2024, 9, 1)):
    dice = random.Random(3)
    level = {i: dice.uniform(6, 12) for i in range(1, 13)}
    return [(int((start + dt.timedelta(d)).strftime("%Y%m%d")), key, 1 if key == 2 else key,
             int(math.exp(level[key] + dice.gauss(0, 1))) - 800 * (dice.random() < 0.02))
            for d in range(days) for key in level if dice.random() < 0.4]


def day(key):
    return dt.datetime.strptime(str(key), "%Y%m%d").date()


def forecasts(spark, facts):
    return {(r.full_date, r.film_key): r for r in forecast_film_gross(spark.createDataFrame(facts, FACT)).collect()}


def error(rows, column):
    return math.sqrt(sum((math.log1p(r[column]) - math.log1p(r.gross_eur)) ** 2 for r in rows) / len(rows))


def test_rows_and_latest_known_gross(spark):
    facts = made_up_facts()
    found = forecasts(spark, facts)
    expected = {}
    for key, film, film_id, gross in facts:
        known = [(day(k), -f, max(g, 0)) for k, f, i, g in facts if i == film_id and day(k) <= day(key) - dt.timedelta(7)]
        if day(key) >= SPLIT and known:
            expected[day(key), film] = (max(gross, 0), max(known)[2])
    assert {k: (r.gross_eur, r.naive_eur) for k, r in found.items()} == expected
    assert all(r.forecast_eur >= 0 for r in found.values())
    assert error(found.values(), "forecast_eur") <= 0.9 * error(found.values(), "naive_eur")


def test_later_facts_change_no_forecast(spark):
    facts, changed_from = made_up_facts(), dt.date(2025, 1, 20)
    changed = [(*f[:3], f[3] * 50 + 7) if day(f[0]) >= changed_from else f for f in facts]
    before, after = forecasts(spark, facts), forecasts(spark, changed)
    early = [key for key in before if key[0] < changed_from + dt.timedelta(7)]
    assert early and len(early) < len(before)
    for key in early:
        assert before[key].forecast_eur == pytest.approx(after[key].forecast_eur, rel=1e-9)


def test_without_earlier_facts_the_latest_gross_is_the_forecast(spark):
    found = forecasts(spark, [(20250301, 1, 1, 40), (20250308, 1, 1, 90), (20250309, 2, 2, 5)])
    assert [(k[0], r.forecast_eur) for k, r in found.items()] == [(dt.date(2025, 3, 8), pytest.approx(40))]
    assert forecasts(spark, []) == {}


def test_next_week_has_every_film_of_the_last_week(spark):
    facts = [f for f in made_up_facts() if f[1] != 5] + [(20240901, 5, 5, 100)]
    rows = next_week(spark.createDataFrame(facts, FACT)).collect()
    last = max(day(f[0]) for f in facts)
    films = {f[2] for f in facts if day(f[0]) > last - dt.timedelta(7)}
    assert {(r.full_date, r.film_id) for r in rows} == {(last + dt.timedelta(n), i) for n in range(1, 8) for i in films}
    assert len(rows) == 7 * len(films) and all(r.forecast_eur >= 0 for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_beats_the_latest_gross_on_the_tables(spark, data_root, scale):
    rows = Q.forecast_film_gross(spark, os.path.join(data_root, scale)).collect()
    assert len(rows) >= 40 and error(rows, "forecast_eur") <= 0.9 * error(rows, "naive_eur")
