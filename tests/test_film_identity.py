"""Duplicate films and misplaced facts against replays film by film and fact by fact."""

import datetime as dt
import random

from pyspark.sql import functions as F

from marquee.operators import film_identity as FI
from marquee.plans import refresh as RF
from marquee.sources.warehouse import FACTS, SCHEMAS, Warehouse

OPEN = dt.date(9999, 12, 31)


def film(key, film_id, title, tmdb=None, start=dt.date(2020, 1, 1), end=OPEN):
    return (key, film_id, tmdb, title, title, None, None, None, None, None, start, end, end == OPEN, dt.datetime(2020, 1, 1))


def fact(day, key, source=1, gross=10):
    return (day, key, source, 1, gross, None, None, None, None, dt.datetime(2024, 1, 1))


def warehouse(spark, folder, films, facts):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables |= {"dim_film": spark.createDataFrame(films, SCHEMAS["dim_film"]), FACTS: spark.createDataFrame(facts, SCHEMAS[FACTS])}
    made = Warehouse(spark, str(folder / "warehouse"))
    made.create(tables, lambda built: None)
    return made


def searches(spark, hits):
    rows = [(title, dt.datetime(2024, 1, 1), f'{{"results": [{{"id": {tmdb}}}]}}') for title, tmdb in hits.items()]
    return spark.createDataFrame(rows, "query_title string, fetched_at timestamp_ntz, response string")


def day_totals(facts):
    return {tuple(r) for r in facts.groupBy("date_key").agg(F.sum("gross_eur"), F.count("*")).collect()}


def test_merges_equal_the_replay(spark, tmp_path):
    dice = random.Random(4)
    films = [film(i, i, f"t{i}", dice.choice([None, None, 900 + i % 4])) for i in range(1, 31)] + [film(50, 3, "t3", None, end=dt.date(2021, 1, 1))]
    hits = {f"t{i}": 900 + i % 5 for i in range(1, 28)}
    facts = sorted({(20240100 + dice.randrange(1, 29), dice.choice([*range(1, 31), 50]), dice.choice([1, 1, 2])) for _ in range(110)})
    owner = {f[0]: f[1] for f in films}
    charts = {i: {(d, s) for d, k, s in facts if owner[k] == i} for i in range(1, 31)}
    groups, expected = {}, set()
    for f in films[:30]:
        if (tmdb := f[2] or hits.get(f[3])) is not None:
            groups.setdefault(tmdb, []).append((f[2] is None, f[1]))
    for tmdb, members in groups.items():
        kept = min(members)[1]
        taken = set(charts[kept])
        for i in sorted(i for _, i in members if i != kept):
            merges = not taken & charts[i]
            taken |= charts[i] if merges else set()
            expected.add((i, kept, tmdb, sum(owner[k] == i for _, k, _ in facts), merges))
    assert {e[4] for e in expected} == {True, False}

    house = warehouse(spark, tmp_path, films, [fact(d, k, s, d % 97) for d, k, s in facts])
    before = day_totals(house.read(FACTS))
    found = RF.merge_duplicate_films(house, searches(spark, hits), dt.date(2024, 2, 1), str(tmp_path / "report"))
    assert {tuple(r) for r in found.collect()} == expected
    assert day_totals(house.read(FACTS)) == before
    merged = {e[0]: e[1] for e in expected if e[4]}
    after = {(r.date_key, r.source_key, owner[r.film_key]) for r in house.read(FACTS).collect()}
    assert after == {(d, s, merged.get(owner[k], owner[k])) for d, k, s in facts}
    assert {r.film_id for r in house.read("dim_film").where("is_current").collect()} == set(range(1, 31)) - set(merged)


def test_facts_move_to_the_version_of_their_day(spark, tmp_path):
    cut = dt.date(2024, 1, 10)
    films = [film(1, 1, "a", end=dt.date(2024, 1, 9)), film(2, 1, "a", start=cut), film(3, 1, "a", start=dt.date(2024, 1, 12)),
             film(4, 4, "b", start=cut), film(5, 1, "a", start=dt.date(2023, 1, 1), end=dt.date(2023, 2, 1))]
    facts = [fact(20240105, 1), fact(20240111, 1), fact(20240115, 1), fact(20240115, 5), fact(20240105, 2), fact(20240116, 1),
             fact(20240116, 2), fact(20240101, 4), fact(20200101, 1, 2), fact(20200101, 2), fact(20240111, 99), fact(20240115, 1, 2)]
    house = warehouse(spark, tmp_path, films, facts)
    before = day_totals(house.read(FACTS))
    found = {tuple(r) for r in RF.realign_fact_versions(house, str(tmp_path / "one")).collect()}
    assert found == {
        (20240111, 1, 1, 2, True), (20240115, 2, 1, 2, True), (20200101, 1, 2, 1, True),
        (20240115, 1, 1, 2, True), (20240115, 1, 5, 2, False),  # two facts for one place
        (20240116, 1, 1, 2, False), (20240105, 1, 2, 1, False)}  # the place is taken
    assert day_totals(house.read(FACTS)) == before
    again = RF.realign_fact_versions(house, str(tmp_path / "two"))
    assert again.where("moved").count() == 0 and day_totals(house.read(FACTS)) == before


def test_no_films(spark, tmp_path):
    house = warehouse(spark, tmp_path, [], [])
    assert RF.merge_duplicate_films(house, searches(spark, {"x": 1}), OPEN, str(tmp_path / "a")).count() == 0
    assert FI.misplaced_facts(house.read(FACTS), house.read("dim_film")).count() == 0
