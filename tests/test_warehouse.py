"""The warehouse as a whole: creation, monthly changes, audited runs and restarts."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import refresh as RF
from marquee.sources.tables import Tables
from marquee.sources.warehouse import FACTS, KEYS, SCHEMAS, Warehouse

NOW = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


class Changed:
    """The given tables, with some replaced."""

    def __init__(self, tables, **others):
        self.spark, self._tables, self._others = tables.spark, tables, others

    def __getattr__(self, name):
        return self._others[name] if name in self._others else getattr(self._tables, name)


def contents(warehouse, but=()):
    return {name: sorted(map(str, warehouse.read(name).drop(*but).collect())) for name in SCHEMAS}


def test_created_whole_and_repeated_without_effect(spark, tables, tmp_path):
    root = str(tmp_path / "house")
    first = {r.table_name: r.rows for r in RF.create_warehouse(tables, root).collect()}
    assert set(first) == set(SCHEMAS) and first["dim_date"] == 7670 and first["dim_source"] == 2
    house = Warehouse(spark, root)
    for name in ("dim_film", FACTS, "fallback_log"):
        given = getattr(tables, name)
        assert house.read(name).exceptAll(given.select(*house.read(name).columns)).count() == 0 and first[name] == given.count()
    for source in (tables, Changed(Tables(spark, root), catalog_details=tables.catalog_details)):
        assert {r.table_name: r.rows for r in RF.create_warehouse(source, root).collect()} == first
    assert [os.path.basename(p) for p in glob.glob(f"{tmp_path}/*")] == ["house"]


def test_missing_rows_are_added(spark, tables, tmp_path):
    root = str(tmp_path / "house")
    less = Changed(tables, **{FACTS: getattr(tables, FACTS).where("date_key % 2 = 0")}, dim_genre=tables.dim_genre.where("genre_key > 3"))
    RF.create_warehouse(less, root)
    RF.create_warehouse(tables, root)
    RF.create_warehouse(tables, str(tmp_path / "direct"))
    assert contents(Warehouse(spark, root)) == contents(Warehouse(spark, str(tmp_path / "direct")))


@pytest.mark.parametrize("fault", ["orphan_film_key", "date_not_in_calendar"])
def test_a_violation_leaves_no_table(spark, tables, tmp_path, fault):
    facts = getattr(tables, FACTS)
    bad = facts.limit(1).withColumn("film_key", F.lit(-5).cast("long")) if fault == "orphan_film_key" else facts.limit(1).withColumn(
        "date_key", F.lit(20990101))
    with pytest.raises(RF.BrokenWarehouse, match=fault):
        RF.create_warehouse(Changed(tables, **{FACTS: facts.unionByName(bad)}), str(tmp_path / "house"))
    assert os.listdir(tmp_path) == []


def test_another_folder_is_left_alone(spark, tables, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        RF.create_warehouse(tables, str(tmp_path))
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_changes_touch_only_their_months(spark, tmp_path):
    def fact(day, key, gross):
        return (day, key, 1, 1, gross, None, None, None, None, NOW)

    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables[FACTS] = spark.createDataFrame([fact(20240101, 1, 5), fact(20240102, 1, 6), fact(20240201, 1, 7), fact(20240301, 1, 8)], SCHEMAS[FACTS])
    house = Warehouse(spark, str(tmp_path / "house"))
    house.create(tables, lambda built: None)

    def files(month):
        return set(glob.glob(f"{house.root}/{FACTS}.parquet/month_key={month}/*.parquet"))

    february = files(202402)
    new = spark.createDataFrame([fact(20240102, 1, 60), fact(20240103, 2, 9)], SCHEMAS[FACTS])
    assert house.change_facts(new, removed=house.read(FACTS).where("date_key >= 20240301")) == [202401, 202403]
    assert {(r.date_key, r.film_key, r.gross_eur) for r in house.read(FACTS).collect()} == {
        (20240101, 1, 5), (20240102, 1, 60), (20240103, 2, 9), (20240201, 1, 7)}
    assert files(202402) == february and not files(202403)
    assert len(house.facts_between(20240131, 20240201).inputFiles()) >= 1
    assert [r.date_key for r in house.facts_between(20240103, 20240201).orderBy("date_key").collect()] == [20240103, 20240201]
    assert house.change_facts(new.where("false")) == []


def test_audited_runs_add_up(spark, tables, tmp_path):
    house = Warehouse(spark, str(tmp_path / "house"))
    house.create(RF.warehouse_tables(tables), lambda built: None)
    before = house.read(FACTS).count()
    lacking = house.read(FACTS).where("source_key = 2 and cinemas is null").count()
    without_id = "is_current and tmdb_id is null"
    runs = {r.run: r for r in RF.audited_runs(tables, house, RF.RunLog(spark, str(tmp_path / "run")), NOW).collect()}
    assert all(r.offered == r.inserted + r.updated + r.dropped for r in runs.values()) and len(runs) == 3
    assert runs["load"].offered == tables.chart_csv.count() and runs["load"].inserted == house.read(FACTS).count() - before > 0
    assert house.read(FACTS).select(*KEYS[FACTS]).distinct().count() == house.read(FACTS).count()
    assert runs["backfill"].offered - runs["backfill"].updated == house.read(FACTS).where("source_key = 2 and cinemas is null").count()
    assert runs["backfill"].offered >= lacking
    assert runs["enrichment"].offered - runs["enrichment"].updated == house.read("dim_film").where(without_id).count()
    assert house.read("dim_film").where("created_at is null").count() == 0
    again = {r.run: r for r in RF.audited_runs(tables, house, RF.RunLog(spark, str(tmp_path / "again")), NOW).collect()}
    assert again["load"].inserted == again["backfill"].updated == again["enrichment"].updated == 0


class Stopped(Exception):
    pass


def test_a_stopped_nightly_run_goes_on(spark, tables, tmp_path, monkeypatch):
    """Stop after every step in turn; each restart must end with the tables of a run without stops."""
    def house(name):
        made = Warehouse(spark, str(tmp_path / name))
        made.create(RF.warehouse_tables(tables), lambda built: None)
        return made

    plain = house("plain")
    report = sorted(map(str, RF.nightly_refresh(tables, plain, str(tmp_path / "plain-run"), NOW).collect()))
    assert report
    stopped, saved, steps = house("stopped"), RF.RunLog.saved, []

    def save_one_then_stop(self, name, make):
        done = self._exists(os.path.join(self.folder, name, "_SUCCESS"))
        out = saved(self, name, make)
        if not done:
            steps.append(name)
            raise Stopped(name)
        return out

    monkeypatch.setattr(RF.RunLog, "saved", save_one_then_stop)
    for _ in range(20):
        try:
            again = RF.nightly_refresh(tables, stopped, str(tmp_path / "stopped-run"), NOW)
            break
        except Stopped:
            pass
    assert len(steps) == len(set(steps)) == len(os.listdir(tmp_path / "plain-run"))
    assert sorted(map(str, again.collect())) == report
    assert contents(stopped) == contents(plain)
