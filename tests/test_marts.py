"""Report tables on hand-made facts."""

import datetime as dt

import pytest

from marquee.operators.facts import preferred_source_rows
from marquee.operators.marts import daily_film_mart, opening_weekends, year_over_year_weeks
from marquee.plans.refresh import publish_mart
from marquee.sources.warehouse import FACTS, SCHEMAS

OPEN = dt.date(9999, 12, 31)


@pytest.fixture
def preferred(spark):
    def make(films, facts):
        """Films as (key, film_id, distributor, from, to, director), facts as (date, key, gross, cinemas)."""
        dim = spark.createDataFrame([(k, i, None, f"Film {i}", None, None, director, d, None, None, a, b, b == OPEN,
                                      dt.datetime(2020, 1, 1)) for k, i, d, a, b, director in films], SCHEMAS["dim_film"])
        rows = [(int(day.replace("-", "")), k, 1, 1, g, None, c, None, None, dt.datetime(2020, 1, 1)) for day, k, g, c in facts]
        return dim, preferred_source_rows(spark.createDataFrame(rows, SCHEMAS[FACTS]), dim)
    return make


def one_version(*ids):
    return [(i, i, None, dt.date(2000, 1, 1), OPEN, None) for i in ids]


def test_weeks_with_gaps_and_week_53(preferred):
    # 2020 has 53 weeks; the week that opens on 31 December 2020 is its last.
    facts = [("2019-01-03", 1, 100, 1), ("2019-01-10", 1, 50, 1), ("2020-01-02", 1, 110, 1), ("2020-01-16", 1, 7, 1),
             ("2020-12-31", 1, 5, 1), ("2021-01-06", 2, 6, 1), ("2021-01-07", 1, 0, 1), ("2022-01-08", 1, 9, 1), ("2022-12-31", 1, 3, 1)]
    found = [tuple(r) for r in year_over_year_weeks(preferred(one_version(1, 2), facts)[1]).orderBy("week_start").collect()]
    day = dt.date
    assert found == [
        (day(2019, 1, 3), 2019, 1, 1, 100, None, None, 100, None),
        (day(2019, 1, 10), 2019, 2, 1, 50, None, None, 150, None),
        (day(2020, 1, 2), 2020, 1, 1, 110, 100, pytest.approx(0.1), 110, 100),
        (day(2020, 1, 16), 2020, 3, 1, 7, None, None, 117, 150),
        (day(2020, 12, 31), 2020, 53, 2, 11, None, None, 128, 150),
        (day(2021, 1, 7), 2021, 1, 1, 0, 110, -1.0, 0, 110),
        (day(2022, 1, 6), 2022, 1, 1, 9, 0, None, 9, 0),
        (day(2022, 12, 29), 2022, 52, 1, 3, None, None, 12, 0)]


def test_opening_weekends(preferred):
    films = [*one_version(1, 3, 4), (2, 1, None, dt.date(2000, 1, 1), dt.date(2001, 1, 1), None)]
    facts = [("2024-01-03", 1, 1000, 9),  # a Wednesday before the opening doesn't count
             ("2024-01-05", 2, 10, None), ("2024-01-07", 1, 20, 4), ("2024-01-08", 1, 5, 90), ("2024-01-20", 1, 25, 8),
             ("2024-01-09", 3, 5, 5), ("2024-01-11", 4, 0, None), ("2024-01-17", 4, 3, 1)]
    found = {tuple(r) for r in opening_weekends(preferred(films, facts)[1]).collect()}
    assert found == {(1, dt.date(2024, 1, 4), 2, 30, 4, 60, 2.0), (4, dt.date(2024, 1, 11), 1, 0, None, 3, None)}


def test_mart_has_one_row_per_fact_and_reads_by_month(spark, preferred, tmp_path):
    films = [(1, 1, 7, dt.date(2000, 1, 1), dt.date(2024, 1, 9), "Old"), (2, 1, 8, dt.date(2024, 1, 5), OPEN, "New"),
             (3, 3, 99, dt.date(2024, 1, 1), OPEN, None), (4, 4, 7, dt.date(2024, 6, 1), OPEN, None)]
    facts = [("2023-12-25", 1, 1, 1), ("2024-01-07", 2, 2, 1), ("2024-01-10", 1, 3, 1), ("2024-01-10", 3, 4, 1), ("2024-01-10", 4, 5, 1)]
    dim, rows = preferred(films, facts)
    distributors = spark.createDataFrame([(7, "Seven", "IT", "major"), (8, "Eight", "IT", "major")], SCHEMAS["dim_distributor"])
    genres = spark.createDataFrame([(1, "Dramma", "Drama", 18), (2, "Guerra", "War", 10752)], SCHEMAS["dim_genre"])
    bridge = spark.createDataFrame([(2, 2, True), (2, 1, True), (1, 2, True), (3, 1, False)], SCHEMAS["bridge_film_genre"])
    mart = daily_film_mart(rows, dim, distributors, genres, bridge)
    found = {(str(r.full_date), r.film_id): (r.distributor, r.director, r.genre, str(r.week_start), r.season, r.holiday_name, r.run_day)
             for r in mart.collect()}
    assert mart.count() == len(facts) and found == {
        ("2023-12-25", 1): ("Seven", "New", "Dramma", "2023-12-21", "inverno", "Natale", 1),
        ("2024-01-07", 1): ("Seven", "New", "Dramma", "2024-01-04", "inverno", None, 14),
        ("2024-01-10", 1): ("Eight", "New", "Dramma", "2024-01-04", "inverno", None, 17),
        ("2024-01-10", 3): ("unknown", None, None, "2024-01-04", "inverno", None, 1),
        ("2024-01-10", 4): ("unknown", None, None, "2024-01-04", "inverno", None, 1)}
    path = str(tmp_path / "mart")
    publish_mart(mart, path)
    publish_mart(mart, path)
    january = spark.read.parquet(path).where("month_start = DATE'2024-01-01'")
    assert january.count() == 4 and len(january.inputFiles()) == 2
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month_start" in plan
