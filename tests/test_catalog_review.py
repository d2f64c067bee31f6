"""Films against every saved search result for their title; all films are invented."""

import datetime as dt
import json

from marquee.operators.catalog import review_catalog_matches


def result(number, title, original=None, released=None):
    return {"id": number, "title": title, "original_title": original, "release_date": released}


def test_verdicts_and_ties(spark):
    day = dt.date(2024, 3, 1)
    films = [(1, 1, 10, "Il Faro", day, True), (2, 2, 20, "Notte", dt.date(2020, 1, 1), False), (3, 2, 20, "NOTTE ", day, True),
             (4, 4, None, "Altrove", day, True), (5, 5, 50, "Sole", day, True), (6, 6, None, "Mare", day, True),
             (7, 7, 71, "Pari", day, True), (8, 8, None, "Pari", day, True)]
    dim = spark.createDataFrame(films, "film_key long, film_id long, tmdb_id long, title_cineguru string, valid_from date, is_current boolean")
    searches = [("il  faro", [result(11, "Tutt'altra cosa"), result(10, None, "IL FARO")]),
                ("Notte", [result(20, "Notte", released="2024-03-02"), result(21, "Notte", released="2019-12-30"),
                           result(22, "Notte", released="2020-02-31"), result(None, "Notte")]),
                ("Altrove", [result(40, "Altrove")]), ("Sole", [result(51, "Completamente diverso")]),
                ("Pari", [result(72, "Pari"), result(71, "Pari"), result(70, "Pari")])]
    rows = [(title, json.dumps({"page": 1, "results": found})) for title, found in searches]
    rows += [rows[0], ("Mare", None), ("Mare", '{"results": [{"id": 1,'), ("Mare", '{"page": 1}'), ("Mare", '{"results": []}')]
    found = review_catalog_matches(dim, spark.createDataFrame(rows, "query_title string, response string"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 10, 10, 100.0, "confirmed"), (3, 20, 21, 100.0, "replace"), (4, None, 40, 100.0, "new"),
        (5, 50, None, None, "unsupported"), (6, None, None, None, "none"),
        (7, 71, 71, 100.0, "confirmed"), (8, None, 70, 100.0, "new")}
