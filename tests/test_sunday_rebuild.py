"""Sunday rows rebuilt from a weekend article minus the stored Thursday to Saturday facts."""

import datetime as dt

from marquee.operators import sunday as SU

# Made-up pages and facts for the test: one archive page linking a weekend
# article, and facts around the Sunday 2024-03-17.
WEEKEND_URL = "https://news.example/2024/03/17/box-office-del-fine-settimana-14-17-marzo-99999/"
ARCHIVE_HTML = f'<html><body><a href="{WEEKEND_URL}">weekend</a><a href="/2024/03/x/">other</a></body></html>'
WEEKEND_HTML = (
    '<html><body><div class="entry-content">'
    "<p>Il fine settimana al cinema.</p>"
    "<p>1 – Film Uno – 100.000 euro (12.000 spettatori) – 300 cinema – media 333 euro – tot. 900.000</p>"
    "<p>2 – Film Due – 6.000 euro (800 spettatori) – 90 cinema – tot. 40.000</p>"
    "<p>3 – Film Tre – 50.000 euro (6.000 spettatori) – 200 cinema – tot. 70.000</p>"
    "<p>11 – Fuori Classifica – 1.000 euro (100 spettatori) – 5 cinema – tot. 2.000</p>"
    "</div></body></html>")

FACT_SCHEMA = ("date_key int, film_key bigint, source_key bigint, rank bigint, gross_eur bigint, admissions bigint, "
               "cinemas bigint, avg_per_cinema_eur bigint, total_gross_eur bigint, created_at timestamp_ntz")
FILM_SCHEMA = ("film_key bigint, film_id bigint, tmdb_id bigint, title_cineguru string, valid_from date, "
               "valid_to date, is_current boolean")


def test_sunday_residual_on_built_rows(spark):
    t = dt.datetime(2024, 3, 20, 9, 0)
    pages = spark.createDataFrame(
        [("https://news.example/box-office/", t, ARCHIVE_HTML), (WEEKEND_URL, t, WEEKEND_HTML),
         (WEEKEND_URL, t - dt.timedelta(days=1), "")],  # an older, empty fetch of the same page
        "url string, fetched_at timestamp_ntz, html string")
    facts = spark.createDataFrame([
        (20240314, 1, 1, 1, 30000, None, None, None, None, t),
        (20240315, 1, 1, 1, 20000, None, None, None, None, t),
        (20240316, 1, 1, 1, 10000, None, 280, None, None, t),
        (20240316, 2, 1, 2, 5000, None, 100, None, None, t),
        (20240316, 4, 2, 2, 7000, None, 120, None, None, t),   # grid row of the same lower-cased title wins
        (20240318, 3, 2, 1, 1000, None, None, None, None, t),  # puts the Sunday inside the fact span
    ], FACT_SCHEMA)
    open_end = dt.date(9999, 12, 31)
    films = spark.createDataFrame(
        [(k, k, None, name, dt.date(2024, 1, 1), open_end, True)
         for k, name in [(1, "Film Uno"), (2, "Film Due"), (3, "Film Tre"), (4, "FILM DUE")]], FILM_SCHEMA)

    rows = {r["title"]: r.asDict() for r in SU.sunday_residual(pages, facts, films).collect()}

    assert set(rows) == {"Film Uno", "Film Due", "Film Tre"}
    sunday = dt.date(2024, 3, 17)
    uno, due, tre = rows["Film Uno"], rows["Film Due"], rows["Film Tre"]
    assert (uno["date"], uno["rank"], uno["gross_eur"], uno["cinemas"], uno["avg_per_cinema_eur"],
            uno["total_gross_eur"], uno["days_matched"]) == (sunday, 1, 40000, 280, 142, 900000, 3)
    assert (due["gross_eur"], due["cinemas"], due["avg_per_cinema_eur"], due["days_matched"]) == (0, 120, None, 1)
    assert (tre["gross_eur"], tre["cinemas"], tre["avg_per_cinema_eur"], tre["days_matched"]) == (50000, None, None, 0)
    assert all(r["admissions"] is None and r["source"] == "CINEGURU" for r in rows.values())


def test_blocked_sunday_gives_no_rows(spark):
    t = dt.datetime(2024, 3, 20, 9, 0)
    pages = spark.createDataFrame([(WEEKEND_URL, t, WEEKEND_HTML)], "url string, fetched_at timestamp_ntz, html string")
    facts = spark.createDataFrame([
        (20240314, 1, 1, 1, 30000, None, None, None, None, t),
        (20240316, 1, 1, 1, 10000, None, 280, None, None, t),  # Friday missing: the Sunday is blocked
        (20240318, 1, 2, 1, 1000, None, None, None, None, t),
    ], FACT_SCHEMA)
    films = spark.createDataFrame([(1, 1, None, "Film Uno", dt.date(2024, 1, 1), dt.date(9999, 12, 31), True)],
                                  FILM_SCHEMA)
    assert SU.sunday_residual(pages, facts, films).count() == 0
