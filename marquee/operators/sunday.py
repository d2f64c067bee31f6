"""Sunday reconstruction from weekend summary articles.

A weekend article gives Thursday-to-Sunday totals per film; Sunday is the
total minus the stored Thursday-to-Saturday gross of the same film, floored at
zero. All Sundays are rebuilt in one plan: weekday facts are keyed by the
Sunday that closes their weekend, so every week is one equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as T
from marquee.operators import facts as FA
from marquee.operators import pages as P


def sunday_residual(web_pages: DataFrame, fact: DataFrame, dim_film: DataFrame, max_rank: int = 10,
                    formats: dict | None = None) -> DataFrame:
    """Sunday chart rows for Sundays that need and allow reconstruction."""
    rebuild = FA.sundays_to_rebuild(fact)
    ready = FA.sunday_preflight(rebuild, fact).where(~F.col("blocked")).select("sunday")
    links = P.weekend_article_lookup(web_pages).join(ready, "sunday").persist()  # read twice, and costs a parse of all pages
    snaps = P.latest_page_snapshots(web_pages).join(links.select(F.col("href").alias("url")).distinct(), "url", "left_semi")
    parsed = P.parse_article_pages(snaps.select("url", "fetched_at", "html"))
    weekend = (P.chart_entries(parsed, formats).where(F.col("gross_eur").isNotNull())
               .join(links.withColumnRenamed("href", "url"), "url")
               .withColumn("title_lower", F.lower("title")))
    partials = FA.weekday_partials(FA.preferred_source_rows(fact, dim_film))
    joined = weekend.join(partials, ["sunday", "title_lower"], "left")
    gross = F.greatest(F.col("gross_eur") - F.coalesce(F.col("gross_thu_sat"), F.lit(0)), F.lit(0)).cast("long")
    cinemas = F.col("sat_cinemas")
    out = joined.select(
        F.col("sunday").alias("date"), "rank", "title", gross.alias("gross_eur"),
        F.lit(None).cast("long").alias("admissions"), cinemas.alias("cinemas"),
        T.floor_ratio(gross, cinemas).alias("avg_per_cinema_eur"), "total_gross_eur",
        F.lit(P.ARTICLE_SOURCE_NAME).alias("source"),
        F.coalesce(F.col("days"), F.lit(0)).cast("int").alias("days_matched"))
    return out.where(F.col("rank") <= max_rank)
