"""Jobs over a large chart read its lines once or twice, not once for each step; all lines are invented."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators import warehouse as W
from marquee.plans import jobs

AT = dt.datetime(2024, 3, 9)
DAYS = [dt.date(2024, 3, n) for n in (4, 5, 6)]


@pytest.fixture
def counted_chart(spark):
    """A chart, and a counter of how often one of its lines was read."""
    read = spark.sparkContext.accumulator(0)

    def title(text):
        read.add(1)
        return text

    rows = [(day, n + 1, name, 1000 - n, 100, 10, None, 5000, "CINEGURU", "a.csv", 10 * i + n, AT)
            for i, day in enumerate(DAYS) for n, name in enumerate(("Il Lupo", "Ponte perduto", "Altrove"))]
    chart = spark.createDataFrame(rows, "date date, rank long, title string, gross_eur long, admissions long, cinemas long, "
                                        "avg_per_cinema_eur long, total_gross_eur long, source string, file_name string, "
                                        "line_no long, written_at timestamp_ntz")
    return chart.withColumn("title", F.udf(title).asNondeterministic()("title")), read, len(rows)


@pytest.fixture
def stored(spark):
    films = spark.createDataFrame([(1, 1, "Il lupo", True)], "film_key long, film_id long, title_cineguru string, is_current boolean")
    facts = spark.createDataFrame(
        [(20240304, 1, 2, 1, 900, 90, None, None, 900, AT)],
        "date_key int, film_key long, source_key long, rank long, gross_eur long, admissions long, cinemas long, "
        "avg_per_cinema_eur long, total_gross_eur long, created_at timestamp_ntz")
    return films, facts


def test_a_load_reads_the_chart_for_titles_and_for_facts(counted_chart, stored):
    chart, read, lines = counted_chart
    new, _, _ = W.load_daily_fact(chart, *stored)
    assert len(new.collect()) == lines
    assert read.value <= 2 * lines


def test_a_repair_reads_the_chart_once(spark, counted_chart, stored):
    chart, read, lines = counted_chart
    log = spark.createDataFrame([(day, None, None) for day in DAYS[:2]], "log_date date, resolved_at timestamp_ntz, notes string")
    summary = jobs.repair_pending_days(log, chart, *stored, AT)["summary"].collect()
    assert sorted((r["log_date"], r["article_rows"], r["facts_inserted"], r["films_filled"]) for r in summary) == [
        (DAYS[0], 3, 3, 1), (DAYS[1], 3, 3, 0)]
    assert read.value <= lines
