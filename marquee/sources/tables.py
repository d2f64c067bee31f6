"""Readers for the raw inputs and the warehouse tables.

Every table lives as ``<folder>/<name>.parquet``. Readers return lazy
DataFrames so that column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.session import make_importable_on_workers

RAW_TABLES = (
    "web_pages", "grid_pages", "chart_csv", "catalog_search", "catalog_details",
)
WAREHOUSE_TABLES = (
    "dim_film", "fact_box_office_daily", "distributor_changes", "fallback_log",
    "dim_genre", "dim_distributor",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).chart_csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        make_importable_on_workers(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
