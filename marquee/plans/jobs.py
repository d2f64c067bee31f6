"""End-to-end jobs: the product's commands as Spark jobs with their outputs.

Every job reads whole tables, checks what it must check before writing, and
writes its outputs with ``mode('overwrite')`` to locations given by the
caller. Updated tables are written to new locations; nothing is written over
a path the same job reads.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T
from marquee.operators import calendar as CA
from marquee.operators import catalog as CT
from marquee.operators import chart as CH
from marquee.operators import contracts as C
from marquee.operators import history as H
from marquee.operators import pages as P
from marquee.operators import sunday as SU
from marquee.operators import warehouse as W
from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import read_table, table_path
from marquee.streaming import kpis as SK
from marquee.streaming import links as SL

log = logging.getLogger(__name__)


class EmptyResult(Exception):
    pass


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the cluster's checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


# --- products -------------------------------------------------------------------

def build_market_product(spark: SparkSession, chart_csv: DataFrame, metadata: DataFrame | None,
                         fact_path: str, kpi_path: str):
    """Validate the chart, build fact and KPI tables, validate KPIs, then write both.

    Writing happens only after both checks pass, so a failed check leaves the
    earlier outputs in place. Metadata is optional; without it the fact has no
    metadata columns.
    """
    C.enforce(C.violation_report(chart_csv, C.RAW_CHART), "fail")
    cast = CH.cast_chart(chart_csv).persist()
    chart = cast.withColumn("title_norm", T.title_norm("title"))
    if metadata is not None:
        chart = chart.join(metadata, "title_norm", "left")
    fact = CH.ordered_chart(chart.drop("file_name", "line_no", "written_at"))
    kpis = CH.daily_market_kpis(cast).orderBy("date")
    kpi_report = C.violation_report(kpis.withColumn("file_name", F.lit(None).cast("string"))
                                    .withColumn("line_no", F.lit(None).cast("long")), C.MARKET_KPIS)
    C.enforce(kpi_report, "fail")
    fact.write.mode("overwrite").parquet(fact_path)
    kpis.write.mode("overwrite").parquet(kpi_path)
    cast.unpersist()
    return fact, kpis


def build_film_metadata(spark: SparkSession, chart_csv: DataFrame, catalog_search: DataFrame, out_path: str):
    """Metadata table from chart titles and saved searches; checked, then written as CSV."""
    meta = CT.build_film_metadata(chart_csv, catalog_search)
    checks = C.value_checks(meta.withColumn("file_name", F.lit(None).cast("string"))
                            .withColumn("line_no", F.lit(None).cast("long")), C.FILM_METADATA)
    nulls = meta.where(F.col("title_norm").isNull()).select(
        F.lit("not_null").alias("rule"), F.lit("title_norm").alias("column"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        F.lit(None).cast("string").alias("value"))
    report = checks.unionByName(nulls).unionByName(C.key_checks(meta, C.FILM_METADATA)).select(F.lit(C.FILM_METADATA.id).alias("contract_id"), *C.VIOLATION_COLUMNS)
    C.enforce(report, "fail")
    meta.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return meta


# --- ingest ------------------------------------------------------------------------

def ingest_articles(spark: SparkSession, web_pages: DataFrame, out_path: str) -> DataFrame:
    """Daily articles to a validated raw chart (warnings only), written as CSV."""
    chart = P.article_chart(web_pages).persist()
    report = C.violation_report(chart.withColumn("file_name", F.lit(None).cast("string"))
                                .withColumn("line_no", F.lit(None).cast("long")), C.RAW_CHART)
    C.enforce(report, "warn")
    if chart.limit(1).count() == 0:
        raise EmptyResult("no chart rows extracted from the article pages")
    CH.ordered_chart(chart).write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return chart


def ingest_grid(spark: SparkSession, grid_pages: DataFrame, out_path: str) -> DataFrame:
    """Grid pages to raw chart rows written as CSV per date; a page with no rows is an error."""
    page = ["url", "fetched_at"]
    filled = P.grid_rows(P.parse_grid_pages(grid_pages)).where(F.col("rank").between(1, 10)).select(*page)
    empty = P.nonempty(grid_pages).select(*page).distinct().join(filled.distinct(), page, "left_anti")
    bad = [(r["url"], str(r["fetched_at"])) for r in empty.orderBy(*page).limit(5).collect()]
    if bad:
        raise EmptyResult(f"grid pages yielded no rows: {bad}")
    rows = P.grid_chart(grid_pages)
    rows.write.mode("overwrite").partitionBy("date").option("header", True).option("escape", '"').csv(out_path)
    return rows


def record_fallback_dates(spark: SparkSession, web_pages: DataFrame, grid_pages: DataFrame,
                          fallback_log: DataFrame, out_path: str, note: str | None = None):
    """Combine sources with failover and write the next fallback ledger."""
    failover = P.source_failover(P.article_chart(web_pages), P.grid_chart(grid_pages))
    ledger = W.fallback_ledger(fallback_log, failover.where("fallback").select("date"), note)
    ledger.write.mode("overwrite").parquet(out_path)
    return failover, ledger


def record_grid_routes(web_pages: DataFrame, grid_pages: DataFrame, fallback_log: DataFrame, out_path: str,
                       start: dt.date, end: dt.date, note: str | None = None) -> DataFrame:
    """Route every date of a range and write the next ledger, with each date that only a grid page serves."""
    routes = P.ingest_routes(web_pages, grid_pages, start, end)
    ledger = W.fallback_ledger(fallback_log, routes.where("route = 'grid'").select("date"), note)
    ledger.write.mode("overwrite").parquet(out_path)
    return routes


def rebuild_sundays(web_pages: DataFrame, fact: DataFrame, dim_film: DataFrame, out_path: str) -> DataFrame:
    """Missing Sundays from weekend totals, checked against the chart contract and written as CSV.

    A violation stops the job before it writes, so earlier output stays.
    """
    rows = CH.ordered_chart(SU.sunday_residual(web_pages, fact, dim_film).select(*P.RAW_CHART_COLUMNS))
    C.enforce(C.violation_report(rows.withColumn("file_name", F.lit(None).cast("string"))
                                 .withColumn("line_no", F.lit(None).cast("long")), C.RAW_CHART), "fail")
    rows.write.mode("overwrite").option("header", True).option("escape", '"').csv(out_path)
    return rows


def backfill_chart_history(web_pages: DataFrame, grid_pages: DataFrame, fallback_log: DataFrame, chart_path: str,
                           ledger_path: str, open_sundays_path: str) -> DataFrame:
    """Write the chart of all saved pages, the next fallback ledger and the Sundays that stay open.

    The chart replaces the earlier one. Contract violations are reported and returned, and stop nothing.
    """
    chart, open_sundays = H.chart_history(web_pages, grid_pages)
    CH.ordered_chart(chart).write.mode("overwrite").parquet(chart_path)
    written = chart.sparkSession.read.parquet(chart_path)
    report = C.violation_report(written.drop("rebuilt").withColumn("file_name", F.lit(None).cast("string"))
                                .withColumn("line_no", F.lit(None).cast("long")), C.RAW_CHART)
    C.enforce(report, "warn")
    served = written.where(F.col("source") == P.GRID_SOURCE_NAME).select("date")
    W.fallback_ledger(fallback_log, served).write.mode("overwrite").parquet(ledger_path)
    open_sundays.orderBy("sunday").write.mode("overwrite").parquet(open_sundays_path)
    return report


# --- warehouse ------------------------------------------------------------------------

def seed_dimensions(spark: SparkSession, fact: DataFrame, dim_source: DataFrame | None, dim_genre: DataFrame,
                    dim_distributor: DataFrame, calendar: DataFrame | None, out_folder: str) -> DataFrame:
    """Write the lookup dimensions with their seed rows and the calendar of all days with facts.

    Rows that are present stay as they are, so a second run inserts nothing.
    Returns the number of rows inserted into each dimension.
    """
    report, *lookups = W.seed_lookup_dimensions(spark, dim_source, dim_genre, dim_distributor)
    days, new_days = CA.extend_calendar(calendar, CA.calendar_dimension(fact))
    for name, table in zip(("dim_source", "dim_genre", "dim_distributor", "dim_date"), [*lookups, days]):
        table.write.mode("overwrite").parquet(table_path(out_folder, name))
    return (report.groupBy("dimension").agg(F.count_if("inserted").alias("inserted"))
            .unionByName(new_days.agg(F.lit("dim_date").alias("dimension"), F.count("*").alias("inserted"))))


def enrich_films(dim_film: DataFrame, catalog_search: DataFrame, catalog_details: DataFrame, dim_genre: DataFrame,
                 bridge: DataFrame | None, film_out: str, bridge_out: str) -> DataFrame:
    """Write catalog values onto films that lack them, and the genre pairs of all catalogued films.

    Returns one row with the number of films enriched and of pairs inserted.
    """
    films, enriched = CT.enrich_film_dimension(dim_film, catalog_search, catalog_details)
    films.write.mode("overwrite").parquet(film_out)
    written = dim_film.sparkSession.read.parquet(film_out)
    pairs, new_pairs = CT.insert_new_pairs(bridge, CT.film_genre_bridge(written, catalog_details, dim_genre))
    pairs.write.mode("overwrite").parquet(bridge_out)
    return (enriched.agg(F.count("*").alias("films_enriched"))
            .join(new_pairs.agg(F.count("*").alias("pairs_inserted"))))


def repair_pending_days(fallback_log: DataFrame, cast: DataFrame, dim_film: DataFrame, fact: DataFrame,
                        resolved_at: dt.datetime) -> dict:
    """Pending fallback dates that now have article rows: load, fill cinemas, resolve.

    Returns the per-date summary, the next ledger, the new facts and the
    filled cinema counts. Dates without article rows stay pending; a resolved
    date keeps its nulls if nothing matched, which the summary reports.
    """
    pending = fallback_log.where(F.col("resolved_at").isNull()).select(F.col("log_date").alias("date"))
    src = F.upper(T.strip_ws("source"))
    # Kept, as every step below starts from them and would read the whole chart again.
    articles = (cast.where(F.col("source").isNull() | (src == "CINEGURU"))
                .join(pending, "date", "left_semi")).persist()
    dates = articles.select("date").distinct()
    new_facts = W.load_daily_fact(articles, dim_film, fact)[0].persist()
    stamped = new_facts.withColumn("created_at", F.lit(resolved_at).cast("timestamp_ntz"))
    next_fact = fact.unionByName(stamped, allowMissingColumns=True)
    on_dates = next_fact.join(dates.select(D.key_from_date("date").alias("date_key")), "date_key", "left_semi")
    filled = W.backfill_cinemas(on_dates, dim_film, articles).persist()
    ledger = W.mark_resolved(fallback_log.select("log_date", "resolved_at", "notes"), dates, resolved_at)
    still_null = (W.apply_backfill(on_dates, filled)
                  .where((F.col("source_key") == 2) & F.col("cinemas").isNull())
                  .groupBy("date_key").agg(F.count("*").alias("grid_rows_without_cinemas")))
    per = (dates.select(D.key_from_date("date").alias("date_key"), F.col("date").alias("log_date"))
           .join(articles.groupBy(D.key_from_date("date").alias("date_key")).agg(F.count("*").alias("article_rows")),
                 "date_key", "left")
           .join(new_facts.groupBy("date_key").agg(F.count("*").alias("facts_inserted")), "date_key", "left")
           .join(W.films_filled_per_date(filled), "date_key", "left")
           .join(still_null, "date_key", "left"))
    summary = per.select(
        "log_date", F.coalesce("article_rows", F.lit(0)).cast("long").alias("article_rows"),
        F.coalesce("facts_inserted", F.lit(0)).cast("long").alias("facts_inserted"),
        F.coalesce("films_filled", F.lit(0)).cast("long").alias("films_filled"),
        F.coalesce("grid_rows_without_cinemas", F.lit(0)).cast("long").alias("grid_rows_without_cinemas"),
        F.lit(resolved_at).cast("timestamp_ntz").alias("resolved_at"))
    return {"summary": summary, "ledger": ledger, "new_facts": new_facts, "filled": filled}


# --- streams ------------------------------------------------------------------------------

def run_chart_kpi_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the KPI stream over ``folder/chart_csv.parquet`` to completion; return current KPIs."""
    work = work or scratch_dir(spark, "chart-kpis")
    schema = read_table(spark, folder, "chart_csv").schema
    q = SK.start_chart_kpis(spark, folder, os.path.join(work, "state"), os.path.join(work, "checkpoint"),
                            schema, glob="chart_csv.parquet")
    q.awaitTermination()
    return SK.current_kpis(spark, os.path.join(work, "state"))


def run_article_link_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Run the link stream over ``folder/web_pages.parquet`` to completion; return the link set."""
    work = work or scratch_dir(spark, "article-links")
    schema = read_table(spark, folder, "web_pages").schema
    sink = os.path.join(work, "links")
    q = SL.start_article_links(spark, folder, sink, os.path.join(work, "checkpoint"), schema,
                               glob="web_pages.parquet")
    q.awaitTermination()
    return spark.read.schema("href string, kind string, date date").parquet(sink)
