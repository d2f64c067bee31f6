"""Jobs on the star warehouse: create it, load charts, fill gaps, and do all of it every night.

A job first works out what becomes of each row it is offered, writes that down
and only then changes the warehouse. Changes go by key, so a job that stopped
half-way can run again. The counts of a run are observed while its outcomes
are written, so they add up and nothing is computed twice.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators import calendar as CA
from marquee.operators import catalog as CT
from marquee.operators import chart as CH
from marquee.operators import facts as FA
from marquee.operators import film_identity as FI
from marquee.operators import forecast as FO
from marquee.operators import pages as P
from marquee.operators import restatement as RS
from marquee.operators import revisions as R
from marquee.operators import warehouse as W
from marquee.sources.tables import Tables
from marquee.sources.warehouse import FACTS, KEYS, SCHEMAS, Warehouse

FIRST_DAY, LAST_DAY = dt.date(2015, 1, 1), dt.date(2035, 12, 31)


class BrokenWarehouse(Exception):
    pass


# --- creation -------------------------------------------------------------------------

def warehouse_tables(tables: Tables, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> dict[str, DataFrame]:
    """The eight tables of a warehouse, from the given ones and the seeds."""
    sources = [(key, name, "IT", True) for name, key in CH.SOURCE_KEYS]
    given = ("dim_film", "dim_genre", "dim_distributor", FACTS, "fallback_log")
    return {name: getattr(tables, name) for name in given} | {
        "dim_date": CA.calendar_attributes(CA.days_between(tables.spark, first_day, last_day)),
        "dim_source": tables.spark.createDataFrame(sources, SCHEMAS["dim_source"]),
        "bridge_film_genre": CT.film_genre_bridge(tables.dim_film, tables.catalog_details, tables.dim_genre),
    }


def check_warehouse(read: Callable[[str], DataFrame]) -> None:
    """Fail with an example if a key, reference or range is violated, or a fact lies outside the calendar."""
    found = FA.warehouse_integrity_checks(read("dim_film"), read(FACTS), read("dim_distributor"), read("dim_genre"))
    outside = read(FACTS).join(read("dim_date").select("date_key"), "date_key", "left_anti").select(
        F.lit("date_not_in_calendar").alias("check"), F.lit(FACTS).alias("table_name"),
        F.concat_ws("|", *KEYS[FACTS]).alias("key_text"))
    example = found.unionByName(outside).first()
    if example:
        raise BrokenWarehouse(f"{example['check']} in {example['table_name']}, key {example['key_text']}")


def create_warehouse(tables: Tables, root: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Write a new warehouse to ``root``, or add to the one there the rows that it lacks.

    All tables are checked before any appears or grows. Rows whose key is
    stored stay as they are. Returns each table's name and number of rows.
    """
    warehouse, new = Warehouse(tables.spark, root), warehouse_tables(tables, first_day, last_day)
    if warehouse.exists():
        more = {name: warehouse.missing(name, rows).checkpoint() for name, rows in new.items()}
        more = {name: rows for name, rows in more.items() if not rows.isEmpty()}
        if more:
            check_warehouse(lambda name: warehouse.read(name).unionByName(more[name]) if name in more else warehouse.read(name))
        for name in SCHEMAS:  # facts come after the dimensions they refer to
            if name in more:
                warehouse.append(name, more[name])
    else:
        warehouse.create(new, lambda built: check_warehouse(built.read))
    counts = [warehouse.read(name).select(F.lit(name).alias("table_name")).groupBy("table_name").agg(F.count("*").alias("rows"))
              for name in SCHEMAS]
    empty = tables.spark.createDataFrame([(name,) for name in SCHEMAS], "table_name string")
    found = counts[0]
    for more_counts in counts[1:]:
        found = found.unionByName(more_counts)
    return empty.join(found, "table_name", "left").select("table_name", F.coalesce("rows", F.lit(0)).alias("rows"))


# --- outcomes -------------------------------------------------------------------------

OUTCOMES = ("inserted", "updated", "dropped")


class RunLog:
    """Saved steps of one run. A run that starts again with the same folder goes on after its last saved step."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.counts: dict[str, dict[str, int]] = {}

    def _exists(self, path: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def saved(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Result of a step: written once, then read. If it has an ``outcome``, its rows are counted on the way."""
        path = os.path.join(self.folder, name)
        if not self._exists(os.path.join(path, "_SUCCESS")):
            rows, seen = make(), None
            if "outcome" in rows.columns:
                seen = Observation(name)
                rows = rows.observe(seen, F.count("*").alias("offered"),
                                    *[F.count_if(F.col("outcome") == x).alias(x) for x in OUTCOMES])
            rows.write.mode("overwrite").parquet(path)
            if seen is not None:
                self.counts[name] = seen.get
        return self.spark.read.parquet(path)

    def once(self, name: str, change: Callable[[], None]) -> None:
        """Apply a change unless an earlier try finished it. It may run again after a stop, so it must go by key."""
        self.saved(f"{name}-done", lambda: (change(), self.spark.range(1))[1])

    def report(self) -> DataFrame:
        """One row per counted step of this run: rows offered, and what became of them."""
        return self.spark.createDataFrame([(run, n["offered"], *[n[x] for x in OUTCOMES]) for run, n in self.counts.items()],
                                          "run string, offered long, inserted long, updated long, dropped long")


def film_keys(warehouse: Warehouse, cast: DataFrame, run: RunLog, at: dt.datetime) -> DataFrame:
    """Film key of every chart title; films that the warehouse lacks are added to it first."""
    films = warehouse.read("dim_film")
    resolved = run.saved("titles", lambda: W.resolve_existing(cast, films))
    registered = run.saved("registered", lambda: W.register_new_films(cast, films, resolved=resolved))
    run.once("films", lambda: warehouse.append("dim_film", warehouse.missing("dim_film", W.new_film_rows(registered, at))))
    return W.resolve_film_keys(cast, films, registered, resolved)


def load_facts(warehouse: Warehouse, cast: DataFrame, run: RunLog, at: dt.datetime) -> DataFrame:
    """Load a chart: new films first, then the facts whose key is new. Returns each chart row's outcome."""
    keys = film_keys(warehouse, cast, run, at)
    rows = run.saved("load", lambda: W.load_outcomes(cast, keys, warehouse.read(FACTS)))
    new = rows.where("outcome = 'inserted'").withColumn("created_at", F.lit(at))
    run.once("facts", lambda: warehouse.change_facts(new))
    return rows


def fill_cinemas(warehouse: Warehouse, cast: DataFrame, run: RunLog) -> DataFrame:
    """Fill the cinema counts that grid facts lack from article rows. Returns each such fact's outcome."""
    facts = warehouse.read(FACTS)

    def outcomes() -> DataFrame:
        found = W.backfill_cinemas(facts, warehouse.read("dim_film"), cast).drop("score")
        lacking = facts.where(f"source_key = {FA.GRID_SOURCE} AND cinemas IS NULL").drop("cinemas", "avg_per_cinema_eur")
        return lacking.join(found, KEYS[FACTS], "left").withColumn(
            "outcome", F.when(F.col("cinemas").isNull(), "dropped").otherwise("updated"))

    rows = run.saved("backfill", outcomes)
    run.once("cinemas", lambda: warehouse.change_facts(rows.where("outcome = 'updated'")))
    return rows


def enrich_films(warehouse: Warehouse, catalog_search: DataFrame, catalog_details: DataFrame, run: RunLog) -> DataFrame:
    """Write catalog values onto current films without a catalog id, and their genres. Returns each one's outcome."""
    films = warehouse.read("dim_film")

    def outcomes() -> DataFrame:
        plan = CT.enrichment_plan(films, catalog_search, catalog_details)
        return CT.films_without_id(films).join(plan, "film_key", "left").withColumn(
            "outcome", F.when(F.col("tmdb_id").isNull(), "dropped").otherwise("updated"))

    rows = run.saved("enrichment", outcomes)

    def write() -> None:
        warehouse.replace("dim_film", CT.write_enrichment(films, rows.where("outcome = 'updated'")))
        pairs = CT.film_genre_bridge(warehouse.read("dim_film"), catalog_details, warehouse.read("dim_genre"))
        warehouse.append("bridge_film_genre", warehouse.missing("bridge_film_genre", pairs))

    run.once("enriched", write)
    return rows


def audited_runs(tables: Tables, warehouse: Warehouse, run: RunLog, at: dt.datetime) -> DataFrame:
    """Load a chart, fill cinemas and enrich films; per run, rows offered, inserted, updated and dropped."""
    cast = CH.cast_chart(tables.chart_csv).persist()
    load_facts(warehouse, cast, run, at)
    fill_cinemas(warehouse, cast, run)
    cast.unpersist()
    enrich_films(warehouse, tables.catalog_search, tables.catalog_details, run)
    return run.report().where(F.col("run").isin("load", "backfill", "enrichment"))


# --- nightly run ------------------------------------------------------------------------

def page_chart(web_pages: DataFrame, grid_pages: DataFrame, at: dt.datetime) -> DataFrame:
    """Chart rows of saved pages in the shape of chart lines; grid rows only for days without an article.

    ``line_no`` is the rank: a day's rows of a source have no other order.
    """
    rows = P.source_failover(P.article_chart(web_pages), P.grid_chart(grid_pages))
    return rows.select(F.lower("source").alias("file_name"), F.col("rank").alias("line_no"), *CH.CHART_COLUMNS,
                       F.lit(at).alias("written_at"), "fallback")


def nightly_refresh(tables: Tables, warehouse: Warehouse, folder: str, at: dt.datetime) -> DataFrame:
    """Carry saved pages into the warehouse and report each day.

    The steps are chart, fact load, cinema backfill, film enrichment and
    fallback ledger; their results are saved in ``folder``. Called again with
    the same folder and time after a stop, the run goes on and ends with the
    same tables. A day that the grid serves becomes pending, and is resolved
    once an article serves it.

    Returns per day: date, fallback, rows, inserted, dropped, cinemas_filled
    and pending.
    """
    run = RunLog(warehouse.spark, folder)
    chart = run.saved("chart", lambda: page_chart(tables.web_pages, tables.grid_pages, at))
    loaded = load_facts(warehouse, chart.drop("fallback"), run, at)
    filled = fill_cinemas(warehouse, chart.drop("fallback"), run)
    enrich_films(warehouse, tables.catalog_search, tables.catalog_details, run)

    def ledger() -> DataFrame:
        noted = W.fallback_ledger(warehouse.read("fallback_log"), chart.where("fallback").select("date"))
        return W.mark_resolved(noted, chart.where("NOT fallback").select("date"), at)

    days = run.saved("ledger", ledger)
    run.once("ledger-written", lambda: warehouse.replace("fallback_log", days))
    per_day = chart.groupBy("date").agg(F.bool_or("fallback").alias("fallback"), F.count("*").alias("rows"))
    outcomes = loaded.groupBy("date").agg(*[F.count_if(F.col("outcome") == x).alias(x) for x in ("inserted", "dropped")])
    cinemas = (filled.where("outcome = 'updated'").groupBy(D.date_from_key("date_key").alias("date"))
               .agg(F.count("*").alias("cinemas_filled")))
    return (per_day.join(outcomes, "date").join(cinemas, "date", "left")
            .join(days.select(F.col("log_date").alias("date"), "pending"), "date", "left")
            .fillna(0, ["cinemas_filled"]).fillna(False, ["pending"]))


# --- corrections --------------------------------------------------------------------------

def publish_chart(chart_csv: DataFrame, chart_path: str, quarantine_path: str) -> DataFrame:
    """Write the current chart over the earlier one, and the lines that can't be used with the reason."""
    cast = CH.cast_chart(chart_csv)
    _, invalid = R.split_rows(cast)
    (chart_csv.join(invalid.select("file_name", "line_no", "reason").distinct(), ["file_name", "line_no"])
     .write.mode("overwrite").parquet(quarantine_path))
    R.current_chart(cast).write.mode("overwrite").parquet(chart_path)
    return chart_csv.sparkSession.read.parquet(chart_path)


def restate_facts(warehouse: Warehouse, chart_csv: DataFrame, folder: str, at: dt.datetime) -> DataFrame:
    """Replace the stored facts of every day and source that the current chart states.

    Months without a change are left alone. After a stop, a call with the same
    ``folder`` and time goes on. That folder then holds the changes
    (``restated``) and the chart rows left out because their film has another
    row that day (``left-out``). Returns the changes.
    """
    run, cast = RunLog(warehouse.spark, folder), CH.cast_chart(chart_csv)
    keys = film_keys(warehouse, cast, run, at)
    films = warehouse.read("dim_film")
    lines = run.saved("lines", lambda: RS.chart_lines(R.current_chart(cast), keys, films))
    run.saved("left-out", lambda: RS.left_out(lines))
    changes = run.saved("restated", lambda: RS.restated_facts(lines, warehouse.read(FACTS), films))
    written = changes.where("action != 'delete'").withColumn("created_at", F.coalesce("created_at", F.lit(at)))
    run.once("facts", lambda: warehouse.change_facts(written, removed=changes.where("action = 'delete'")))
    return changes


def merge_duplicate_films(warehouse: Warehouse, catalog_search: DataFrame, closed_on: dt.date, report_path: str) -> DataFrame:
    """Unite films registered twice. The report at ``report_path`` has all duplicates, also those left apart."""
    films, facts = warehouse.read("dim_film"), warehouse.read(FACTS)
    FI.find_duplicate_films(films, CT.catalog_top_hit(catalog_search), facts).write.mode("overwrite").parquet(report_path)
    found = warehouse.spark.read.parquet(report_path)
    after, moves = FI.merge_films(found, films, facts, closed_on)
    _move(warehouse, moves)
    warehouse.replace("dim_film", after)
    return found


def realign_fact_versions(warehouse: Warehouse, report_path: str) -> DataFrame:
    """Move facts to the film version of their day. The report names them and those that could not move."""
    facts = warehouse.read(FACTS)
    FI.misplaced_facts(facts, warehouse.read("dim_film")).write.mode("overwrite").parquet(report_path)
    found = warehouse.spark.read.parquet(report_path)
    _move(warehouse, FI.moved_facts(facts, found))
    return found


def _move(warehouse: Warehouse, moves: DataFrame) -> None:
    """Write facts under ``new_film_key`` in place of ``film_key``."""
    moves = moves.checkpoint()
    warehouse.change_facts(moves.drop("film_key").withColumnRenamed("new_film_key", "film_key"), removed=moves)


def publish_forecast(warehouse: Warehouse, path: str) -> None:
    """Write next week's forecasts of the films in cinemas over the earlier ones."""
    FO.next_week(FA.preferred_source_rows(warehouse.read(FACTS), warehouse.read("dim_film"))).write.mode("overwrite").parquet(path)


def publish_mart(mart: DataFrame, path: str) -> None:
    """Write the daily film mart by month, sorted by day, over the earlier one.

    A reader that filters on ``month_start`` opens only those months, and one
    that filters on ``full_date`` skips the row groups of other days.
    """
    (mart.withColumn("month_start", F.trunc("full_date", "month")).repartition("month_start")
     .sortWithinPartitions("month_start", "full_date").write.mode("overwrite").partitionBy("month_start").parquet(path))
