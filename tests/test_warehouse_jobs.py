"""Jobs that write dimensions, ledgers and rebuilt Sundays, on the saved tables."""

import datetime as dt
import os

import pytest

from marquee.operators.contracts import ContractViolation
from marquee.plans import jobs
from marquee.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def counts(report):
    return {r["dimension"]: r["inserted"] for r in report.collect()}


def test_a_second_seed_inserts_nothing(spark, tables, tmp_path):
    fact = tables.fact_box_office_daily
    genres, distributors = tables.dim_genre.limit(2), tables.dim_distributor.limit(1)
    first = counts(jobs.seed_dimensions(spark, fact, None, genres, distributors, None, str(tmp_path / "one")))
    assert all(first.values()) and len(first) == 4
    seeded = Tables(spark, str(tmp_path / "one"))
    again = jobs.seed_dimensions(spark, fact, seeded.dim_source, seeded.dim_genre, seeded.dim_distributor,
                                 seeded.dim_date, str(tmp_path / "two"))
    assert set(counts(again).values()) == {0}
    for name, key in (("dim_genre", "genre_key"), ("dim_distributor", "distributor_key"), ("dim_date", "date_key")):
        table = getattr(Tables(spark, str(tmp_path / "two")), name)
        assert table.count() == table.select(key).distinct().count() == getattr(seeded, name).count()


def test_enriched_films_are_enriched_once(spark, tables, tmp_path):
    def run(films, bridge, name):
        out = [str(tmp_path / f"{name}-{x}") for x in ("films", "bridge")]
        report = jobs.enrich_films(films, tables.catalog_search, tables.catalog_details, tables.dim_genre, bridge, *out)
        return report.first(), *map(spark.read.parquet, out)

    before = tables.dim_film
    report, films, bridge = run(before, None, "one")
    without = "is_current and tmdb_id is null"
    assert report["films_enriched"] == before.where(without).count() - films.where(without).count() > 0
    assert report["pairs_inserted"] == bridge.count() > 0
    assert films.count() == before.count()
    report, _, same = run(films, bridge, "two")
    assert tuple(report) == (0, 0) and same.count() == bridge.count()


def test_dates_served_by_a_grid_page_only_enter_the_ledger(spark, tmp_path):
    monday = dt.date(2024, 3, 4)
    pages = spark.createDataFrame([], "url string, fetched_at timestamp_ntz, html string")
    grid = spark.createDataFrame([(monday, "<p>x</p>"), (dt.date(2024, 3, 9), "<p>x</p>")], "chart_date date, html string")
    log = spark.createDataFrame([(dt.date(2024, 1, 2), None, "old")], "log_date date, resolved_at timestamp_ntz, notes string")
    jobs.record_grid_routes(pages, grid, log, str(tmp_path / "log"), monday, dt.date(2024, 3, 10), "grid")
    found = spark.read.parquet(str(tmp_path / "log")).collect()
    assert {(r["log_date"], r["notes"]) for r in found} == {(dt.date(2024, 1, 2), "old"), (monday, "grid")}


def test_a_failed_check_leaves_the_earlier_sundays(spark, tmp_path, monkeypatch):
    row = (dt.date(2024, 3, 10), 1, "Film", 100, 10, 5, 20, 1000, "CINEGURU")
    kind = ("date date, rank long, title string, gross_eur long, admissions long, cinemas long, "
            "avg_per_cinema_eur long, total_gross_eur long, source string")
    out = str(tmp_path / "sundays")
    for rank, fails in ((1, False), (-3, True)):
        rows = spark.createDataFrame([(row[0], rank, *row[2:])], kind)
        monkeypatch.setattr(jobs.SU, "sunday_residual", lambda *_, rows=rows: rows)
        if fails:
            with pytest.raises(ContractViolation):
                jobs.rebuild_sundays(None, None, None, out)
        else:
            jobs.rebuild_sundays(None, None, None, out)
    assert [r["rank"] for r in spark.read.option("header", True).csv(out).collect()] == ["1"]
