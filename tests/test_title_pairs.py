"""Titles compared group by group give the pairs of comparing each two; all titles are invented."""

import datetime as dt
import random

from marquee.functions import similarity
from marquee.functions.similarity import lcs_length, similar_forms, token_set_score
from marquee.operators import matching as M
from marquee.operators import warehouse as W
from test_registration import brute_force

WORDS = ("Il", "LA", "lupo", "Blu", "ponte", "città", "perduta", "perduto", "d'oro", "2", "–")


def some_titles(dice, count, most=5):
    return sorted({" ".join(dice.choices(WORDS, k=dice.randint(1, most))) for _ in range(count)})


def test_all_pairs_across_blocks():
    dice = random.Random(5)
    forms = sorted({" ".join(sorted(set(t.lower().split()))) for t in some_titles(dice, 200)} | {"x" * 300 + " lupo"})
    for least in (60.0, 85.0, 100.0):
        expected = {(x, y, token_set_score(x, y)) for x in forms for y in forms if token_set_score(x, y) >= least}
        found = list(similar_forms(forms, forms, least, block=37))
        assert len(found) == len(expected) and set(found) == expected


def test_only_differing_words_are_compared_letter_by_letter(monkeypatch):
    compared = []
    monkeypatch.setattr(similarity, "lcs_length", lambda a, b: compared.append((a, b)) or lcs_length(a, b))
    long = " ".join(f"parola{n}" for n in range(10, 40))
    (pair,) = similar_forms([f"{long} perduta"], [f"{long} perduto"], 85.0)
    assert pair[2] == token_set_score(*pair[:2]) and compared[0] == ("perduta", "perduto")


def test_pairs_keep_every_spelling_and_stay_within_their_day(spark):
    rows = [(1, "Il Lupo"), (1, "lupo  IL"), (2, "il lupo"), (None, "il lupo"), (1, None), (1, " ")]
    left = spark.createDataFrame(rows, "day int, title string")
    right = spark.createDataFrame([(1, "LUPO blu"), (1, "Lupo il"), (2, "ponte"), (None, "il lupo"), (1, " ")], "day int, film string")
    found = M.similar_pairs(left, "title", right, "film", block_keys=["day"]).collect()
    assert sorted(map(tuple, found)) == [(1, "Il Lupo", "Lupo il", 100.0), (1, "lupo  IL", "Lupo il", 100.0)]


def test_registration_of_many_similar_titles(spark):
    dice, at = random.Random(7), dt.datetime(2024, 1, 5)
    titles = some_titles(dice, 150) + ["", " ", "città BLU"]
    dice.shuffle(titles)
    chart = [(at, "a.csv", n, t, dt.date(2024, 1, 1 + n % 28)) for n, t in enumerate(titles)]
    films = [(9, "ponte perduto", True), (4, "Altrove", False)]
    got = W.register_new_films(spark.createDataFrame(chart, "written_at timestamp_ntz, file_name string, line_no long, title string, date date"),
                               spark.createDataFrame(films, "film_key long, title_cineguru string, is_current boolean"))
    expected = brute_force(chart, films)
    assert len({x[0] for x in expected.values()}) > 5
    assert {r["title"]: (r["new_film_title"], r["film_rank"], r["film_key"], r["valid_from"]) for r in got.collect()} == expected
