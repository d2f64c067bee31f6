"""Contract checks on rows with one known fault each."""

import datetime as dt

import pytest

from marquee.operators import chart as CH
from marquee.operators import contracts as C
from marquee.operators import facts as FA
from marquee.plans import jobs
from marquee.sources.warehouse import FACTS, SCHEMAS

COLUMNS = ("date", "rank", "title", "gross_eur", "source")


def chart(spark, *rows, columns=COLUMNS):
    kind = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([("f", i, *row) for i, row in enumerate(rows)], f"file_name string, line_no long, {kind}")


def faults(report):
    return {(r.rule, r.column, r.line_no, r.value) for r in report.collect()}


def test_structure_and_value_faults(spark):
    raw = chart(spark, ("2024-01-01", "1", "Ok", "5", "CINEGURU"), ("01/02/2024", None, "x", "1.5", None), ("2024-02-30", "1.0", None, "", "CINETEL"),
                ("2024-01-01", "11", "x", "-1", "ALTRO"), ("2024-01-01", "0", "x", None, "cinetel"))
    structure = {("coerce", "date", 1, "01/02/2024"), ("not_null", "rank", 1, None), ("coerce", "gross_eur", 1, "1.5"),
                 ("coerce", "date", 2, "2024-02-30"), ("coerce", "gross_eur", 2, "")}
    values = {("maximum", "rank", 3, "11"), ("minimum", "gross_eur", 3, "-1"), ("allowed_values", "source", 3, "ALTRO"),
              ("minimum", "rank", 4, "0"), ("allowed_values", "source", 4, "cinetel")}
    assert faults(C.structure_checks(raw)) == structure
    assert faults(C.value_checks(C.contract_cast(raw))) == values
    report = C.violation_report(raw)
    assert faults(report) == structure | values and {r.contract_id for r in report.collect()} == {C.RAW_CHART.id}
    assert C.enforce(report, "warn") == 10
    with pytest.raises(C.ContractViolation, match=r"10 violation\(s\)"):
        C.enforce(report, "fail")
    assert C.enforce(report.where("false"), "fail") == 0


def test_missing_columns(spark):
    found = faults(C.structure_checks(chart(spark, ("2024-01-01", "1"), columns=("date", "rank"))))
    assert found == {("missing_column", c, None, None) for c in ("title", "gross_eur")}


def test_repeated_keys_and_unique_values(spark):
    rows = [("a", 1), ("a", 2), ("b", 2), ("c", None), ("d", None), (None, 3)]
    found = C.key_checks(spark.createDataFrame(rows, "title_norm string, tmdb_id long"), C.FILM_METADATA)
    assert faults(found) == {("unique", "tmdb_id", None, "2"), ("primary_key", "title_norm", None, "a")}


def test_metadata_with_a_repeated_id_is_not_written(spark, tmp_path):
    titles = chart(spark, ("2024-01-01", "1", "Uno", "5", None), ("2024-01-01", "2", "Uno (2024)", "5", None))
    answer = '{"results": [{"id": 7, "popularity": 1.0}]}'
    search = spark.createDataFrame([(t, dt.datetime(2024, 1, 1), answer) for t in ("Uno", "Uno (2024)")],
                                   "query_title string, fetched_at timestamp_ntz, response string")
    with pytest.raises(C.ContractViolation, match="unique"):
        jobs.build_film_metadata(spark, titles, search, str(tmp_path / "meta"))
    assert not (tmp_path / "meta").exists()
    jobs.build_film_metadata(spark, titles, search.limit(1), str(tmp_path / "meta"))
    assert spark.read.option("header", True).csv(str(tmp_path / "meta")).count() == 1


def test_market_product_keeps_the_earlier_one_on_a_violation(spark, tmp_path):
    out = [str(tmp_path / x) for x in ("fact", "kpis")]
    columns = (*COLUMNS, "admissions", "cinemas")
    good = chart(spark, ("2024-01-01", "2", "Due", "5", None, "1", "1"), ("2024-01-01", "1", "Uno", "10", "CINETEL", "2", "5"), columns=columns)
    jobs.build_market_product(spark, good, None, *out)
    with pytest.raises(C.ContractViolation):
        jobs.build_market_product(spark, good.unionByName(chart(spark, ("2024-01-02", "99", "x", "5", None, "1", "1"), columns=columns)), None, *out)
    (kpi,) = spark.read.parquet(out[1]).collect()
    assert (kpi.gross_total_eur, kpi.admissions_total, kpi.cinemas_total, kpi.unique_titles, kpi.avg_ticket_price_eur) == (15, 3, 6, 2, 5.0)
    assert [r.title for r in spark.read.parquet(out[0]).orderBy("rank").collect()] == ["Uno", "Due"]


def test_an_unknown_source_fails_even_a_count(spark):
    rows = chart(spark, ("d", "1", "t", "1", " Cinetel "), ("d", "1", "t", "1", ""), ("d", "1", "t", "1", None))
    assert [(r.source_key, r.defaulted) for r in CH.resolve_source_keys(rows).orderBy("line_no").collect()] == [(2, False), (1, True), (1, True)]
    with pytest.raises(Exception, match="unknown chart source: ALTRO"):
        CH.resolve_source_keys(rows.unionByName(chart(spark, ("d", "1", "t", "1", "ALTRO")))).count()


def test_each_integrity_rule(spark):
    day, end = dt.date(2024, 1, 1), dt.date(9999, 12, 31)
    film = lambda key, film_id, tmdb=None, distributor=None, to=end: (
        key, film_id, tmdb, "t", None, None, None, distributor, None, None, day, to, to == end, dt.datetime(2024, 1, 1))
    films = [film(1, 1, 5), film(2, 2, 5), film(3, 1, None, 9), film(4, 4, to=dt.date(2023, 1, 1)), film(4, 40)]
    fact = lambda key, film=1, source=1, rank=1, gross=1: (key, film, source, rank, gross, None, None, None, None, None)
    facts = [fact(20240101), fact(20240101), fact(20240102, 77), fact(20240103, source=3), fact(20240104, rank=11),
             fact(20240105, gross=-1), fact(20240230)]
    table = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    found = FA.warehouse_integrity_checks(table(films, "dim_film"), table(facts, FACTS), table([(1, "a", None, None)] * 2, "dim_distributor"),
                                          table([(1, "a", "b", 1)] * 2, "dim_genre"))
    assert {(r.check, r.key_text) for r in found.collect()} == {
        ("duplicate_key", "4"), ("duplicate_key", "20240101|1|1"), ("duplicate_key", "1"), ("orphan_film_key", "20240102|77|1"),
        ("unknown_source_key", "20240103|1|3"), ("orphan_distributor_key", "3"), ("rank_out_of_range", "20240104|1|1"),
        ("gross_out_of_range", "20240105|1|1"), ("invalid_date_key", "20240230|1|1"), ("multiple_current_per_tmdb_id", "5"),
        ("multiple_current_per_film_id", "1"), ("valid_to_before_valid_from", "4")}
