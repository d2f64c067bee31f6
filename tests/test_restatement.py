"""Restated facts against a replay day by day, and the job on a small warehouse."""

import datetime as dt
import random

from marquee.operators.restatement import VALUES, chart_lines, left_out, restated_facts
from marquee.plans import refresh as RF
from marquee.sources.warehouse import FACTS, SCHEMAS, Warehouse

OPEN, AT = dt.date(9999, 12, 31), dt.datetime(2024, 5, 1)
CHART = "date date, source string, rank long, title string, gross_eur long, admissions long, cinemas long, total_gross_eur long"
LINE = ("file_name string, line_no long, date string, rank string, title string, gross_eur string, admissions string, "
        "cinemas string, avg_per_cinema_eur string, total_gross_eur string, source string, written_at timestamp_ntz")


def film(key, film_id, title):
    return (key, film_id, None, title, title, None, None, None, None, None, dt.date(2020, 1, 1), OPEN, True, dt.datetime(2020, 1, 1))


def stored(day, key, source, rank, gross, admissions=None, cinemas=None, total=None):
    return (day, key, source, rank, gross, admissions, cinemas, gross // cinemas if gross and cinemas else None, total, dt.datetime(2024, 1, 1))


def replay(chart, titles, owner, facts):
    """Changes by key: (action, values)."""
    film_of = lambda key: owner.get(key, ("own", key))
    out = {}
    for day, source in {(r[0], r[1]) for r in chart}:
        date_key, source_key = int(day.strftime("%Y%m%d")), {"CINEGURU": 1, "CINETEL": 2}[source]
        said, have = {}, {}
        for r in sorted((r for r in chart if r[:2] == (day, source)), key=lambda r: r[2]):
            said.setdefault(film_of(titles[r[3]]), (titles[r[3]], (r[2], *r[4:])))
        for f in sorted((f for f in facts if (f[0], f[2]) == (date_key, source_key)), key=lambda f: f[1]):
            have.setdefault(film_of(f[1]), []).append((f[1], (*f[3:7], f[8])))
        for who in said.keys() | have.keys():
            keys = have.get(who, [])
            for key, _ in keys[1:] if who in said else keys:
                out[date_key, source_key, key] = ("delete", (None,) * 5)
            if who in said and not keys:
                out[date_key, source_key, said[who][0]] = ("insert", said[who][1])
            elif who in said:
                new = tuple(a if a is not None else b for a, b in zip(said[who][1], keys[0][1]))
                if new != keys[0][1]:
                    out[date_key, source_key, keys[0][0]] = ("update", new)
    return out


def test_changes_equal_the_replay(spark):
    dice = random.Random(8)
    titles = {f"t{i}": i for i in range(1, 9)}
    films = [film(i, 1 if i == 2 else i, f"t{i}") for i in range(1, 8)]  # 1 and 2 are one film; 8 isn't listed yet
    some = lambda: dice.choice([None, 0, 4, 9])
    days = [dt.date(2024, 1, d) for d in range(1, 9)]
    chart = [(day, source, rank, title, dice.choice([50, 60]), some(), some(), some())
             for day in days[:6] for source in ("CINEGURU", "CINETEL")
             for rank, title in enumerate(dice.sample(sorted(titles), 5), 1)]
    facts = [stored(int(day.strftime("%Y%m%d")), key, source, dice.randint(1, 3), dice.choice([50, 60]), some(), some(), some())
             for day in days[1:] for source in (1, 2) for key in dice.sample([*range(1, 9), 77], 5)]
    dim, fact = spark.createDataFrame(films, SCHEMAS["dim_film"]), spark.createDataFrame(facts, SCHEMAS[FACTS])
    lines = chart_lines(spark.createDataFrame(chart, CHART), spark.createDataFrame(list(titles.items()), "title string, film_key long"), dim)
    found = restated_facts(lines, fact, dim).collect()
    expected = replay(chart, titles, {f[0]: f[1] for f in films}, facts)
    assert {x[0] for x in expected.values()} == {"insert", "update", "delete"}
    assert {(r.date_key, r.source_key, r.film_key): (r.action, tuple(r[x] for x in VALUES)) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.avg_per_cinema_eur == (r.gross_eur // r.cinemas if r.gross_eur and r.cinemas else None) for r in found)
    both = sum({"t1", "t2"} <= {r[3] for r in chart if r[:2] == key} for key in {r[:2] for r in chart})
    assert both and left_out(lines).count() == both


def test_job_changes_only_stated_days_and_a_second_run_nothing(spark, tmp_path):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["dim_film"] = spark.createDataFrame([film(1, 1, "Primo giorno"), film(2, 2, "La lunga estate")], SCHEMAS["dim_film"])
    tables[FACTS] = spark.createDataFrame([stored(20240101, 1, 1, 1, 10, 3), stored(20240101, 2, 1, 2, 5),
                                           stored(20240201, 1, 1, 1, 7)], SCHEMAS[FACTS])
    house = Warehouse(spark, str(tmp_path / "warehouse"))
    house.create(tables, lambda built: None)
    line = lambda no, rank, title, gross: ("a", no, "2024-01-01", rank, title, gross, None, "2", None, None, None, AT)
    lines = spark.createDataFrame([line(1, "1", "Primo giorno", "12"), line(2, "2", "Quattro zampe", "6")], LINE)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "warehouse").glob(f"{FACTS}*/month_key=202402/*")}
    assert untouched
    changes = RF.restate_facts(house, lines, str(tmp_path / "run-1"), AT)
    assert {(r.film_key, r.action) for r in changes.collect()} == {(1, "update"), (2, "delete"), (3, "insert")}
    columns = ["date_key", "film_key", "rank", "gross_eur", "admissions", "avg_per_cinema_eur", "created_at"]
    after = {tuple(r) for r in house.read(FACTS).select(*columns).collect()}
    assert after == {(20240101, 1, 1, 12, 3, 6, dt.datetime(2024, 1, 1)), (20240101, 3, 2, 6, None, 3, AT),
                     (20240201, 1, 1, 7, None, None, dt.datetime(2024, 1, 1))}
    assert all(p.stat().st_mtime_ns == time for p, time in untouched.items())
    assert RF.restate_facts(house, lines, str(tmp_path / "run-2"), AT).isEmpty()
    assert {tuple(r) for r in house.read(FACTS).select(*columns).collect()} == after
