"""The chart from saved pages alone, on invented pages of one weekend and the next Sunday."""

import datetime as dt

import pytest
from test_page_chain import article, grid

from marquee.operators.history import chart_history, latest_grid_rows
from marquee.plans import jobs

THURSDAY, FRIDAY, SATURDAY, SUNDAY = (dt.date(2024, 3, day) for day in (7, 8, 9, 10))
SITE = "https://news.example/2024/03"
FETCHED = dt.datetime(2024, 3, 20)


def line(rank, title, gross, total):
    return f"{rank} – {title} – {gross} euro (10 spettatori) – 5 cinema/20 euro – tot. {total}"


def cells(title, gross):
    return ["1", f"<strong>{title}</strong>", "", "", "", gross, "9", "900", "99"]


@pytest.fixture
def pages(spark):
    web = [(f"{SITE}/07/box-office-giovedi-7-marzo/", article(line(1, "Il faro", 100, 100), line(1, "Doppio", 1, 1))),
           (f"{SITE}/07/box-office-giovedi-7-marzo-bis/", article(line(1, "Altra pagina", 7, 7))),
           (f"{SITE}/08/box-office-venerdi-8-marzo/", article(line(1, "IL FARO", 150, 250), line(2, "Altrove", 90, 90))),
           (f"{SITE}/09/box-office-sabato-9-marzo/", article(line(1, "Il Faro", 200, 450), line(11, "Fuori", 1, 1))),
           (f"{SITE}/10/box-office-fine-settimana-7-10-marzo/",
            article(line(1, "Il faro", 750, 750), line(2, "Altrove", 60, 150), line(3, "Nuovo", 40, 40))),
           (f"{SITE}/17/box-office-fine-settimana-14-17-marzo/", article(line(1, "Il faro", 500, 1250))),
           (f"{SITE}/18/box-office-lunedi-18-marzo/", article(line(1, "Il faro", 5, 1255)))]
    grids = [(dt.date(2024, 3, 14), "g", FETCHED, grid(cells("VECCHIO", "10"))),
             (dt.date(2024, 3, 14), "h", FETCHED, grid(cells("GRIGLIA", "20"))),
             (dt.date(2024, 3, 14), "i", FETCHED, "<p>down</p>"), (FRIDAY, "f", FETCHED, grid(cells("UNUSED", "1")))]
    return (spark.createDataFrame([(url, FETCHED, html) for url, html in web], "url string, fetched_at timestamp_ntz, html string"),
            spark.createDataFrame(grids, "chart_date date, url string, fetched_at timestamp_ntz, html string"))


def test_days_and_rebuilt_sundays(pages):
    chart, still_open = chart_history(*pages)
    rows = {(r.date, r["rank"]): (r.title, r.gross_eur, r.cinemas, r.avg_per_cinema_eur, r.source, r.rebuilt) for r in chart.collect()}
    day = lambda title, gross: (title, gross, 5, gross // 5, "CINEGURU", False)
    assert rows == {
        (THURSDAY, 1): day("Altra pagina", 7), (FRIDAY, 1): day("IL FARO", 150), (FRIDAY, 2): day("Altrove", 90),
        (SATURDAY, 1): day("Il Faro", 200), (dt.date(2024, 3, 18), 1): day("Il faro", 5),
        (dt.date(2024, 3, 14), 1): ("GRIGLIA", 20, None, None, "CINETEL", False),
        (SUNDAY, 1): ("Il faro", 400, 5, 80, "CINEGURU", True), (SUNDAY, 2): ("Altrove", 0, None, None, "CINEGURU", True),
        (SUNDAY, 3): ("Nuovo", 40, None, None, "CINEGURU", True)}
    assert [tuple(r) for r in still_open.collect()] == [
        (dt.date(2024, 3, 17), True, [dt.date(2024, 3, 15), dt.date(2024, 3, 16)])]


def test_equal_fetches_take_the_greater_html(spark):
    pages = [(FRIDAY, "g", FETCHED, grid(cells(title, "10"))) for title in ("AAA", "CCC", "BBB", "CCC")]
    frame = spark.createDataFrame(pages, "chart_date date, url string, fetched_at timestamp_ntz, html string")
    assert [r.title for r in latest_grid_rows(frame).collect()] == ["CCC"]


def test_no_pages(pages):
    chart, still_open = chart_history(*(x.limit(0) for x in pages))
    assert chart.collect() == [] and still_open.collect() == []


def test_the_job_writes_chart_ledger_and_open_sundays(spark, pages, tmp_path):
    paths = [str(tmp_path / name) for name in ("chart", "ledger", "open")]
    log = spark.createDataFrame([(FRIDAY, FETCHED, "kept")], "log_date date, resolved_at timestamp_ntz, notes string")
    for _ in range(2):
        jobs.backfill_chart_history(*pages, log, *paths)
    chart, ledger, still_open = map(spark.read.parquet, paths)
    assert (chart.count(), still_open.count()) == (9, 1)
    assert {(r.log_date, r.pending) for r in ledger.collect()} == {(FRIDAY, False), (dt.date(2024, 3, 14), True)}
