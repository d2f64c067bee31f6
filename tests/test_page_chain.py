"""From saved pages to chart rows: articles, prose figures, grids, failover, and jobs that must stop."""

import datetime as dt

import pytest

from marquee.operators import pages as P
from marquee.plans import jobs

MONDAY, TUESDAY = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
ARTICLE = "https://news.example/2024/03/04/box-office-lunedi-4-marzo/"


def article(*paragraphs):
    """An invented daily article."""
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return f'<html><head><meta name="author" content="Anna"></head><body><div class="entry-content">{body}</div></body></html>'


LINES = ("1 – Il faro – 100 euro (10 spettatori) – 5 cinema/20 euro – tot. 900", "2 – La Notte: due – 80 euro – tot. 80",
         "3 – Altrove – 60 euro – tot. 60", "11 – Fuori – 1 euro – tot. 1")
PROSE = ("<strong>Il faro</strong> incassa 120 euro in 344 cinema.", "<em>La notte, due</em> supera i 90 euro.",
         "<strong>Altrov</strong> resta in 7 sale, 0 euro.", "<strong>Altro</strong> sale di un gradino.")


@pytest.fixture
def pages(spark):
    def make(*rows):
        return spark.createDataFrame([(url, dt.datetime(2024, 3, 6, hour), html) for url, hour, html in rows],
                                     "url string, fetched_at timestamp_ntz, html string")
    return make


def grid(*rows, chart_date=MONDAY):
    head = "".join(f'<datatable-header-cell>{x}</datatable-header-cell>' for x in (
        "Pos", "Titolo", "Prima", "Nazione", "Distribuzione", "Incasso", "Presenze", "Incasso al", "Presenze al"))
    body = "".join("<datatable-body-row>" + "".join(f"<datatable-body-cell>{x}</datatable-body-cell>" for x in row)
                   + "</datatable-body-row>" for row in rows)
    return f"<ngx-datatable><datatable-header>{head}</datatable-header><datatable-body>{body}</datatable-body></ngx-datatable>"


def test_prose_figures_and_override(pages):
    parsed = P.parse_article_pages(pages((ARTICLE, 1, article(*PROSE, *LINES)))).persist()
    figures = P.prose_figures(P.prose_titles(parsed))
    assert {(r.title, r.euro, r.cinemas) for r in figures.collect()} == {
        ("Il faro", 120, 344), ("La notte, due", 90, None), ("Altrov", 0, 7)}
    found = {r["rank"]: (r.gross_eur, r.cinemas, r.avg_per_cinema_eur, r.para_pos) for r in
             P.prose_match_override(P.chart_entries(parsed), figures).collect()}
    assert found == {1: (120, 344, 0, 1), 2: (90, None, None, 2), 3: (60, 7, 8, 3), 11: (1, None, None, None)}


def test_failover_takes_the_grid_only_without_an_article(spark, pages):
    web = pages((ARTICLE, 1, article("old")), (ARTICLE, 2, article(*LINES)))
    grids = spark.createDataFrame(
        [(day, f"g{day}", dt.datetime(2024, 3, 6), grid(["1", "<strong>DA GRIGLIA</strong>", "", "ITA", "X", "€ 1.000", "90", "€ 2.000", "99"],
                                                        ["Totale", "", "", "", "", "5", "5", "5", "5"])) for day in (MONDAY, TUESDAY)],
        "chart_date date, url string, fetched_at timestamp_ntz, html string")
    rows = {(r.date, r["rank"]): (r.title, r.gross_eur, r.admissions, r.source, r.fallback) for r in
            P.source_failover(P.article_chart(web), P.grid_chart(grids)).collect()}
    assert rows == {(MONDAY, 1): ("Il faro", 100, 10, "CINEGURU", False), (MONDAY, 2): ("La Notte: due", 80, None, "CINEGURU", False),
                    (MONDAY, 3): ("Altrove", 60, None, "CINEGURU", False), (TUESDAY, 1): ("DA GRIGLIA", 1000, 90, "CINETEL", True)}


def test_an_empty_grid_page_does_not_hide_behind_another_of_its_day(spark, tmp_path):
    good = grid(["1", "Film", "", "", "", "5", "5", "5", "5"])
    schema = "chart_date date, url string, fetched_at timestamp_ntz, html string"
    rows = [(MONDAY, "a", dt.datetime(2024, 3, 6), good), (MONDAY, "b", dt.datetime(2024, 3, 6), "<p>down</p>")]
    with pytest.raises(jobs.EmptyResult, match="'b'"):
        jobs.ingest_grid(spark, spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    jobs.ingest_grid(spark, spark.createDataFrame(rows[:1], schema), str(tmp_path / "out"))
    assert spark.read.option("header", True).csv(str(tmp_path / "out")).first()["title"] == "Film"


def test_no_article_rows_is_an_error(spark, pages, tmp_path):
    with pytest.raises(jobs.EmptyResult):
        jobs.ingest_articles(spark, pages((ARTICLE, 1, article("nothing ranked"))), str(tmp_path / "out"))
