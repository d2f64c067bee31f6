"""Film registration in rounds equals the one-title-at-a-time greedy it replaces."""

import datetime as dt
import os

import duckdb
from pyspark.sql import Row

from marquee.functions.similarity import token_set_score
from marquee.operators import matching as M
from marquee.operators import warehouse as W


def sequential_registration(titles, films, max_key):
    """titles: [(order, title, date)] unmatched, films: [(key, title)] current.

    Walks titles in order; each joins the earliest new film with the same
    lower-cased title, else the best new film scoring 85 or more (earliest on
    ties), else registers a new film.
    """
    new = []  # (rank, title, date)
    out = {}
    for _, title, date in sorted(titles):
        same = [f for f in new if f[1].lower() == title.lower()]
        if same:
            pick = same[0]
        else:
            scored = [(token_set_score(title, f[1]), -f[0], f) for f in new]
            scored = [s for s in scored if s[0] >= 85]
            pick = max(scored)[2] if scored else None
        if pick is None:
            pick = (len(new) + 1, title, date)
            new.append(pick)
        out[title] = (pick[1], pick[0], max_key + pick[0], pick[2])
    return out


def brute_force(chart, films):
    """chart: [(written_at, file_name, line_no, title, date)], films: [(key, title, is_current)]."""
    first = {}
    for row in chart:
        if row[3] is None:
            continue
        key = (row[0], row[1], row[2])
        if row[3] not in first or key < first[row[3]][0]:
            first[row[3]] = (key, row[4])
    current = [(k, t) for k, t, cur in films if cur]
    unmatched = []
    for title, (order, date) in first.items():
        if any(t.lower() == title.lower() for _, t in current):
            continue
        if any(token_set_score(title, t) >= 85 for _, t in current):
            continue
        unmatched.append((order, title, date))
    return sequential_registration(unmatched, current, max(k for k, _, _ in films))


def _spark_result(df):
    return {r["title"]: (r["new_film_title"], r["film_rank"], r["film_key"], r["valid_from"]) for r in df.collect()}


def test_registration_on_built_rows(spark):
    t0 = dt.datetime(2024, 1, 5, 23, 0)
    films = [(1, "Il Gladiatore", True), (2, "La Grande Bellezza", True), (3, "Vecchio Film", False)]
    chart_rows = [
        (t0, "a.csv", 1, "il gladiatore", "2024-01-04"),           # exact, existing film
        (t0, "a.csv", 2, "Nuovo Mondo", "2024-01-04"),             # registers film 1
        (t0, "a.csv", 3, "NUOVO MONDO", "2024-01-04"),             # same lower-case title
        (t0, "a.csv", 4, "nuovo  mondo", "2024-01-04"),            # same tokens, score 100
        (t0, "a.csv", 5, "Vecchio Film", "2024-01-04"),            # only a closed version: new film
        (t0, "a.csv", 6, None, "2024-01-04"),                      # null title: ignored
        (t0, "b.csv", 1, "Un Altro Titolo", "2024-01-05"),         # registers
        (t0, "b.csv", 2, "Un Altro Titolo 2", "2024-01-05"),       # token superset, score 100
        (t0, "b.csv", 3, "alpha beta gamma", "2024-01-05"),        # registers
        (t0, "b.csv", 4, "alpha beta delta", "2024-01-05"),        # below 85: registers
        (t0, "b.csv", 5, "Nuovo Mondo", "2024-01-05"),             # repeat of an earlier title
        (t0 - dt.timedelta(days=1), "z.csv", 9, "Zeta", "2024-01-03"),  # earlier write: first in order
    ]
    chart = spark.createDataFrame(
        [Row(written_at=w, file_name=f, line_no=n, title=t, date=dt.date.fromisoformat(d))
         for w, f, n, t, d in chart_rows],
        "written_at timestamp_ntz, file_name string, line_no bigint, title string, date date")
    dim = spark.createDataFrame([Row(film_key=k, title_cineguru=t, is_current=c) for k, t, c in films],
                                "film_key bigint, title_cineguru string, is_current boolean")
    got = _spark_result(W.register_new_films(chart, dim))
    expected = brute_force([(w, f, n, t, dt.date.fromisoformat(d)) for w, f, n, t, d in chart_rows], films)
    assert got == expected
    assert got["Zeta"][1] == 1 and got["NUOVO MONDO"][0] == "Nuovo Mondo"
    assert got["alpha beta delta"][0] == "alpha beta delta"
    assert "il gladiatore" not in got


def test_fuzzy_resolution_matches_all_pairs(spark, sf001):
    """The blocked similarity join finds every pair scoring 85 or more."""
    chart = spark.read.parquet(os.path.join(sf001, "chart_csv.parquet")).where("title is not null")
    dim = spark.read.parquet(os.path.join(sf001, "dim_film.parquet"))
    titles = [r[0] for r in chart.select("title").distinct().collect()]
    films = [(r[0], r[1]) for r in dim.where("is_current").select("film_key", "title_cineguru").collect()]
    expected = {}
    for t in titles:
        best = None
        for k, ft in films:
            s = token_set_score(t, ft)
            if s >= 85 and (best is None or (-s, k) < (-best[1], best[0])):
                best = (k, s)
        expected[t] = best
    got = {r["title"]: (r["film_key"], r["score"]) if r["film_key"] is not None else None
           for r in M.resolve_films_fuzzy(chart.select("title").distinct(), dim).collect()}
    assert got == expected
