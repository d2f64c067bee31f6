"""Named queries over a folder of tables: one function per query, ``(spark, folder)``.

Each function reads the tables it needs from ``folder`` (``<name>.parquet``)
and returns a lazy DataFrame with the query's documented columns. Parameters
that a caller would normally pass (date ranges, as-of days, thresholds) take
documented defaults here; the operators in ``marquee.operators`` accept them
explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.operators import calendar as CA
from marquee.operators import catalog as CT
from marquee.operators import chart as CH
from marquee.operators import contracts as C
from marquee.operators import facts as FA
from marquee.operators import film_identity as FI
from marquee.operators import forecast as FO
from marquee.operators import history as H
from marquee.operators import marts as MA
from marquee.operators import matching as M
from marquee.operators import pages as P
from marquee.operators import restatement as RS
from marquee.operators import revisions as R
from marquee.operators import sunday as SU
from marquee.operators import warehouse as W
from marquee.plans import refresh as RF
from marquee.plans.jobs import scratch_dir
from marquee.sources.tables import Tables
from marquee.sources.warehouse import Warehouse

CAST_COLUMNS = ("file_name", "line_no", "date", "rank", "title", "gross_eur", "admissions", "cinemas",
                "avg_per_cinema_eur", "total_gross_eur", "source", "written_at")


def _t(spark, folder) -> Tables:
    return Tables(spark, folder)


def _cast(t: Tables) -> DataFrame:
    return CH.cast_chart(t.chart_csv)


# --- chart lines ------------------------------------------------------------------

def contract_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Chart text cast to the chart contract, value by value; rows and extra columns kept."""
    return _cast(_t(spark, folder)).select(*CAST_COLUMNS)


def clean_numeric_columns(spark, folder):
    return CH.clean_numeric_columns(_t(spark, folder).chart_csv)


def clean_date_columns(spark, folder):
    return CH.clean_date_columns(_t(spark, folder).chart_csv)


def title_join_keys(spark, folder):
    return CH.title_join_keys(_t(spark, folder).chart_csv)


def title_match_keys(spark, folder):
    return CH.title_match_keys(_t(spark, folder).chart_csv)


def distinct_titles(spark, folder):
    return CH.distinct_titles(_t(spark, folder).chart_csv)


def dedup_chart_rows(spark, folder):
    return CH.dedup_chart_rows(_cast(_t(spark, folder)))


def ordered_chart(spark, folder):
    chart = CH.dedup_chart_rows(_cast(_t(spark, folder)))
    return CH.ordered_chart(chart.select("date", "rank", "title", "gross_eur", "source"))


def chart_quality_filter(spark, folder, max_rank: int = 10, check_gross: bool = True):
    cast = _cast(_t(spark, folder)).drop("written_at")
    return CH.chart_quality_filter(cast, max_rank, check_gross)


DEFAULT_AS_OF = dt.date(2026, 12, 31)


def date_range_filter(spark, folder, as_of: dt.date = DEFAULT_AS_OF, start=dt.date(2024, 1, 1),
                      end=dt.date(2024, 12, 31), preset=None):
    cast = _cast(_t(spark, folder))
    return CH.date_range_filter(cast, as_of, start, end, preset).select(
        "file_name", "line_no", "date", "rank", "title", "gross_eur", "source")


def daily_market_kpis(spark, folder):
    return CH.daily_market_kpis(_cast(_t(spark, folder)))


def kpi_consistency_check(spark, folder):
    return CH.kpi_consistency_check(CH.daily_market_kpis(_cast(_t(spark, folder))))


def rows_per_date_check(spark, folder, min_rows: int = 1, max_rows: int = 10):
    return CH.rows_per_date_check(CH.dedup_chart_rows(_cast(_t(spark, folder))), min_rows, max_rows)


def freshness_check(spark, folder, max_delay_hours: int = 48):
    return CH.freshness_check(_cast(_t(spark, folder)), max_delay_hours)


def resolve_source_keys(spark, folder):
    return CH.resolve_source_keys(_t(spark, folder).chart_csv)


def publish_current_chart(spark, folder):
    """One valid chart from overlapping files: the latest to state a day replaces the others."""
    return R.current_chart(_cast(_t(spark, folder)))


def chart_revision_history(spark, folder):
    """Every state that each chart line has had as later files restated its day."""
    return R.chart_history(_cast(_t(spark, folder)))


def restate_stored_facts(spark, folder):
    """Facts that the current chart inserts, updates or deletes, as a plain load ignores corrected files."""
    t = _t(spark, folder)
    cast = _cast(t)
    lines = RS.chart_lines(R.current_chart(cast), W.resolve_film_keys(cast, t.dim_film), t.dim_film)
    return RS.restated_facts(lines, t.fact_box_office_daily, t.dim_film).drop("created_at")


def forecast_film_gross(spark, folder, split: dt.date = FO.SPLIT):
    """Gross of each film and day from ``split`` on, as it was to be expected a week before."""
    t = _t(spark, folder)
    return FO.forecast_film_gross(FA.preferred_source_rows(t.fact_box_office_daily, t.dim_film), split)


def contract_structure_checks(spark, folder):
    return C.structure_checks(_t(spark, folder).chart_csv, C.RAW_CHART)


def contract_value_checks(spark, folder):
    return C.value_checks(_cast(_t(spark, folder)), C.RAW_CHART)


def contract_violation_report(spark, folder, mode: str = "warn"):
    report = C.violation_report(_t(spark, folder).chart_csv, C.RAW_CHART)
    C.enforce(report, mode)
    return report


def contract_key_check(spark, folder):
    cast = _cast(_t(spark, folder)).where(F.col("date").isNotNull() & F.col("rank").isNotNull())
    return C.key_repeats(cast, ["date", "rank", "source"])


# --- stored facts ----------------------------------------------------------------

def per_cinema_average(spark, folder):
    return FA.per_cinema_average(_t(spark, folder).fact_box_office_daily)


def kpi_ratios(spark, folder):
    return FA.kpi_ratios(_t(spark, folder).fact_box_office_daily)


def calendar_dimension(spark, folder):
    return CA.calendar_dimension(_t(spark, folder).fact_box_office_daily)


def holiday_flags(spark, folder):
    return CA.holiday_flags(_t(spark, folder).fact_box_office_daily)


def holiday_uplift(spark, folder):
    """Market gross on public holidays against the same weekday in the four weeks around."""
    t = _t(spark, folder)
    fact = t.fact_box_office_daily
    return FA.holiday_uplift(FA.preferred_source_rows(fact, t.dim_film), CA.holiday_flags(fact))


def cinema_weeks(spark, folder):
    return CA.cinema_weeks(_t(spark, folder).fact_box_office_daily)


def peak_rank(spark, folder, start=None, end=None):
    return FA.peak_rank(_t(spark, folder).fact_box_office_daily, start, end)


def missing_days(spark, folder, as_of: dt.date | None = None, days: int = 30):
    """Days without facts in the ``days`` before ``as_of`` (default: the day after the last fact)."""
    fact = _t(spark, folder).fact_box_office_daily
    if as_of is None:
        last = fact.agg(F.max(D.date_from_key("date_key"))).first()[0]
        as_of = (last or DEFAULT_AS_OF) + dt.timedelta(days=1)
    return FA.missing_days(fact, as_of, days)


def cumulative_gross_drops(spark, folder):
    return FA.cumulative_gross_drops(_t(spark, folder).fact_box_office_daily)


def daily_coverage_stats(spark, folder):
    t = _t(spark, folder)
    return FA.daily_coverage_stats(t.fact_box_office_daily, t.dim_film)


def _preferred(t: Tables) -> DataFrame:
    return FA.preferred_source_rows(t.fact_box_office_daily, t.dim_film)


def preferred_source_rows(spark, folder):
    return _preferred(_t(spark, folder)).select(*FA.PREFERRED_COLUMNS)


def calendar_rollups(spark, folder):
    return FA.calendar_rollups(_preferred(_t(spark, folder)))


def film_run_summary(spark, folder):
    return FA.film_run_summary(_preferred(_t(spark, folder)))


def film_weekly_holdover(spark, folder):
    """Each film's gross per cinema week and its ratio to the week before."""
    return FA.film_weekly_holdover(_preferred(_t(spark, folder)))


def distributor_weekly_share(spark, folder):
    t = _t(spark, folder)
    return FA.distributor_weekly_share(_preferred(t), t.dim_film, t.dim_distributor)


def distributor_film_count(spark, folder):
    """Films per distributor and cinema week, crediting the distributor valid on each day."""
    t = _t(spark, folder)
    return FA.distributor_film_count(_preferred(t), t.dim_film, t.dim_distributor)


def daily_film_mart(spark, folder):
    """Every charted film and day with its distributor, director, genre, calendar and day of run."""
    t = _t(spark, folder)
    bridge = CT.film_genre_bridge(t.dim_film, t.catalog_details, t.dim_genre)
    return MA.daily_film_mart(_preferred(t), t.dim_film, t.dim_distributor, t.dim_genre, bridge)


def year_over_year_weeks(spark, folder):
    """Gross of each cinema week and year so far against the year before."""
    return MA.year_over_year_weeks(_preferred(_t(spark, folder)))


def opening_weekends(spark, folder):
    """Opening weekend of each film, and its whole run as a multiple of it."""
    return MA.opening_weekends(_preferred(_t(spark, folder)))


def source_disagreement(spark, folder):
    return FA.source_disagreement(_t(spark, folder).fact_box_office_daily)


def star_weekday_rows(spark, folder):
    t = _t(spark, folder)
    return FA.star_weekday_rows(t.fact_box_office_daily, t.dim_film)


def weekday_partials(spark, folder):
    return FA.weekday_partials(_preferred(_t(spark, folder)))


def sundays_to_rebuild(spark, folder):
    return FA.sundays_to_rebuild(_t(spark, folder).fact_box_office_daily)


def sunday_preflight(spark, folder):
    fact = _t(spark, folder).fact_box_office_daily
    return FA.sunday_preflight(FA.sundays_to_rebuild(fact), fact)


def films_to_enrich(spark, folder):
    return FA.films_to_enrich(_t(spark, folder).dim_film)


def warehouse_integrity_checks(spark, folder):
    t = _t(spark, folder)
    return FA.warehouse_integrity_checks(t.dim_film, t.fact_box_office_daily, t.dim_distributor, t.dim_genre)


# --- catalog -----------------------------------------------------------------------

def catalog_top_hit(spark, folder):
    return CT.catalog_top_hit(_t(spark, folder).catalog_search)


def catalog_detail_merge(spark, folder):
    t = _t(spark, folder)
    return CT.catalog_detail_merge(CT.catalog_top_hit(t.catalog_search), t.catalog_details)


def build_film_metadata(spark, folder):
    t = _t(spark, folder)
    return CT.build_film_metadata(t.chart_csv, t.catalog_search)


def review_catalog_matches(spark, folder):
    """Whether each current film carries the catalog entry that fits its title best."""
    t = _t(spark, folder)
    return CT.review_catalog_matches(t.dim_film, t.catalog_search)


def contract_unique_check(spark, folder):
    t = _t(spark, folder)
    return C.unique_repeats(CT.build_film_metadata(t.chart_csv, t.catalog_search), "tmdb_id")


def metadata_key_check(spark, folder):
    return CT.metadata_key_check(CT.catalog_top_hit(_t(spark, folder).catalog_search))


def chart_with_metadata(spark, folder):
    t = _t(spark, folder)
    joined = CT.chart_with_metadata(_cast(t), CT.build_film_metadata(t.chart_csv, t.catalog_search))
    return joined.select("file_name", "line_no", "date", "rank", "title", "title_norm", *CT.METADATA_COLUMNS)


def build_market_product(spark, folder):
    t = _t(spark, folder)
    joined = CT.chart_with_metadata(_cast(t), CT.build_film_metadata(t.chart_csv, t.catalog_search))
    return joined.select(*CH.CHART_COLUMNS, "title_norm", *CT.METADATA_COLUMNS)


def film_genre_bridge(spark, folder):
    t = _t(spark, folder)
    return CT.film_genre_bridge(t.dim_film, t.catalog_details, t.dim_genre)


def enrich_film_dimension(spark, folder):
    t = _t(spark, folder)
    return CT.enrich_film_dimension(t.dim_film, t.catalog_search, t.catalog_details)[0].select(*CT.DIM_FILM_COLUMNS)


# --- warehouse ----------------------------------------------------------------------

def seed_lookup_dimensions(spark, folder):
    t = _t(spark, folder)
    return W.seed_lookup_dimensions(spark, None, t.dim_genre, t.dim_distributor)[0]


def resolve_films_exact(spark, folder):
    t = _t(spark, folder)
    return M.resolve_films_exact(t.chart_csv.where(F.col("title").isNotNull()), t.dim_film)


def resolve_films_fuzzy(spark, folder):
    t = _t(spark, folder)
    titles = t.chart_csv.where(F.col("title").isNotNull()).select("title").distinct()
    exact = M.resolve_films_exact(titles, t.dim_film)
    return M.resolve_films_fuzzy(exact.where(F.col("film_key").isNull()).select("title"), t.dim_film)


def register_new_films(spark, folder):
    t = _t(spark, folder)
    return W.register_new_films(_cast(t), t.dim_film)


def load_daily_fact(spark, folder):
    """Facts a load of the whole chart would insert."""
    t = _t(spark, folder)
    return W.load_daily_fact(_cast(t), t.dim_film, t.fact_box_office_daily)[0]


def _scratch_warehouse(t: Tables, label: str) -> tuple[Warehouse, str]:
    """A warehouse of the folder's tables in the shared checkpoint folder, and an unused folder beside it."""
    base = scratch_dir(t.spark, label)
    warehouse = Warehouse(t.spark, f"{base}/warehouse")
    warehouse.create(RF.warehouse_tables(t), lambda built: None)
    return warehouse, f"{base}/run"


def create_warehouse(spark, folder):
    """Rows of each table of a new warehouse."""
    return RF.create_warehouse(_t(spark, folder), f"{scratch_dir(spark, 'warehouse')}/warehouse")


def load_audit_counts(spark, folder, at: dt.datetime = dt.datetime(2027, 1, 1)):
    """Rows offered, inserted, updated and dropped by a load, a cinema backfill and a film enrichment."""
    t = _t(spark, folder)
    warehouse, run = _scratch_warehouse(t, "audit")
    return RF.audited_runs(t, warehouse, RF.RunLog(spark, run), at)


def nightly_refresh(spark, folder, at: dt.datetime = dt.datetime(2027, 1, 1)):
    """What became of each day's saved pages in a copy of the warehouse."""
    t = _t(spark, folder)
    warehouse, run = _scratch_warehouse(t, "nightly")
    return RF.nightly_refresh(t, warehouse, run, at)


def merge_duplicate_films(spark, folder):
    """Films that share a catalog id with a kept one, and whether their facts can join its own."""
    t = _t(spark, folder)
    return FI.find_duplicate_films(t.dim_film, CT.catalog_top_hit(t.catalog_search), t.fact_box_office_daily)


def realign_fact_versions(spark, folder):
    """Facts on another film version than the one of their day, and whether they can move there."""
    t = _t(spark, folder)
    return FI.misplaced_facts(t.fact_box_office_daily, t.dim_film)


def backfill_cinemas(spark, folder):
    t = _t(spark, folder)
    return W.backfill_cinemas(t.fact_box_office_daily, t.dim_film, _cast(t))


def scd2_distributor_change(spark, folder):
    t = _t(spark, folder)
    nxt, _ = W.scd2_distributor_change(t.dim_film, t.distributor_changes, t.dim_distributor)
    return nxt.select("film_key", "film_id", "distributor_key", "valid_from", "valid_to", "is_current",
                      "tmdb_id", "title_cineguru")


def fallback_ledger(spark, folder, note: str | None = None):
    t = _t(spark, folder)
    failover = P.source_failover(P.article_chart(t.web_pages), P.grid_chart(t.grid_pages))
    dates = failover.where("fallback").select("date")
    return W.fallback_ledger(t.fallback_log, dates, note)


def repair_pending_days(spark, folder, resolved_at: dt.datetime | None = None):
    """Pending fallback dates that now have article rows: rows loaded, cinemas filled, resolved."""
    from marquee.plans.jobs import repair_pending_days as job
    t = _t(spark, folder)
    return job(t.fallback_log, _cast(t), t.dim_film, t.fact_box_office_daily,
               resolved_at or dt.datetime(2027, 1, 1))["summary"]


# --- pages -------------------------------------------------------------------------------

def latest_page_snapshots(spark, folder):
    return P.latest_page_snapshots(_t(spark, folder).web_pages)


def archive_daily_links(spark, folder):
    return P.archive_daily_links(_t(spark, folder).web_pages)


def weekend_links(spark, folder):
    return P.weekend_links(_t(spark, folder).web_pages)


def weekend_article_lookup(spark, folder):
    return P.weekend_article_lookup(_t(spark, folder).web_pages)


def _parsed(spark, folder):
    return P.parse_article_pages(_t(spark, folder).web_pages)


def article_authors(spark, folder):
    return P.article_authors(_parsed(spark, folder))


def format_dispatch(spark, folder):
    return P.format_dispatch(_parsed(spark, folder))


def article_rank_lines(spark, folder):
    return P.article_rank_lines(_parsed(spark, folder)).drop("page_hash")


def chart_entries(spark, folder):
    return P.chart_entries(_parsed(spark, folder)).drop("page_hash")


def prose_titles(spark, folder):
    return P.prose_titles(_parsed(spark, folder)).drop("page_hash")


def prose_figures(spark, folder):
    return P.prose_figures(P.prose_titles(_parsed(spark, folder))).drop("page_hash")


def prose_match_override(spark, folder):
    parsed = P.persisted_parse(_t(spark, folder).web_pages)
    out = P.prose_match_override(P.chart_entries(parsed), P.prose_figures(P.prose_titles(parsed)))
    return out.drop("page_hash")


def ingest_articles(spark, folder):
    return P.article_chart(_t(spark, folder).web_pages)


def _parsed_grid(spark, folder):
    return P.parse_grid_pages(_t(spark, folder).grid_pages)


def grid_header_map(spark, folder):
    return P.grid_header_map(_parsed_grid(spark, folder))


def grid_rows(spark, folder):
    return P.grid_rows(_parsed_grid(spark, folder)).select(*P.GRID_ROW_COLUMNS)


def conform_source_rows(spark, folder):
    return P.conform_source_rows(P.grid_rows(_parsed_grid(spark, folder)))


def ingest_grid(spark, folder):
    return P.grid_chart(_t(spark, folder).grid_pages)


def source_failover(spark, folder):
    t = _t(spark, folder)
    return P.source_failover(P.article_chart(t.web_pages), P.grid_chart(t.grid_pages))


def ingest_routes(spark, folder, start=None, end=None):
    """Routes per day; the default range spans every dated article and grid page."""
    t = _t(spark, folder)
    if start is None or end is None:
        art = P.nonempty(t.web_pages).select(P.daily_link_date(F.col("url")).alias("d"))
        grid = t.grid_pages.select(F.col("chart_date").alias("d"))
        lo, hi = art.unionByName(grid).agg(F.min("d"), F.max("d")).first()
        start = start or lo or DEFAULT_AS_OF
        end = end or hi or DEFAULT_AS_OF
    return P.ingest_routes(t.web_pages, t.grid_pages, start, end)


def sunday_residual(spark, folder):
    t = _t(spark, folder)
    return SU.sunday_residual(t.web_pages, t.fact_box_office_daily, t.dim_film)


def rebuild_sundays(spark, folder):
    """Rebuilt Sunday rows in raw chart shape, ordered by date and rank."""
    rows = sunday_residual(spark, folder).select(*P.RAW_CHART_COLUMNS)
    return CH.ordered_chart(rows)


def backfill_chart_history(spark, folder):
    """The complete daily chart from saved pages alone, missing Sundays rebuilt."""
    t = _t(spark, folder)
    return H.chart_history(t.web_pages, t.grid_pages)[0]


# --- streams -----------------------------------------------------------------------------

def stream_chart_kpis(spark, folder):
    """Daily KPIs maintained by the chart-file stream, after every file has arrived."""
    from marquee.plans.jobs import run_chart_kpi_stream
    return run_chart_kpi_stream(spark, folder)


def stream_article_links(spark, folder):
    """Dated daily and weekend links maintained by the page stream, after every page has arrived."""
    from marquee.plans.jobs import run_article_link_stream
    return run_article_link_stream(spark, folder)
