"""The star warehouse: eight typed tables in one folder.

Each table is ``<root>/<name>.parquet``, so the folder can be read like any
other folder of tables. Facts are partitioned by month (yyyymm). A new
warehouse is built beside its place and moved there in one step; later writes
add rows, or replace single months.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir
from marquee.sources.tables import table_path

FACTS = "fact_box_office_daily"
PARTITION = "month_key"

#: Columns and types of each table; the first columns named in KEYS identify a row.
SCHEMAS = {
    "dim_date": "date_key int, full_date date, year int, quarter int, month int, month_name_it string, week_number int, "
                "day_of_week int, is_weekend boolean, is_holiday boolean, holiday_name string, season string, cinema_week int",
    "dim_source": "source_key long, name string, country string, is_active boolean",
    "dim_distributor": "distributor_key long, name string, country string, type string",
    "dim_genre": "genre_key long, name_it string, name_orig string, tmdb_genre_id long",
    "dim_film": "film_key long, film_id long, tmdb_id long, title_cineguru string, title_it string, title_orig string, "
                "director string, distributor_key long, runtime_min long, release_date date, valid_from date, valid_to date, "
                "is_current boolean, created_at timestamp_ntz",
    "bridge_film_genre": "film_key long, genre_key long, is_primary boolean",
    FACTS: "date_key int, film_key long, source_key long, rank long, gross_eur long, admissions long, cinemas long, "
           "avg_per_cinema_eur long, total_gross_eur long, created_at timestamp_ntz",
    "fallback_log": "log_date date, resolved_at timestamp_ntz, notes string",
}
KEYS = {
    "dim_date": ["date_key"], "dim_source": ["source_key"], "dim_distributor": ["distributor_key"],
    "dim_genre": ["genre_key"], "dim_film": ["film_key"], "bridge_film_genre": ["film_key", "genre_key"],
    FACTS: ["date_key", "film_key", "source_key"], "fallback_log": ["log_date"],
}


def typed(name: str, rows: DataFrame) -> DataFrame:
    """The table's columns in order with their types; a value that doesn't fit its type fails the job."""
    return rows.select(*[F.col(c).cast(kind).alias(c) for c, kind in (x.split() for x in SCHEMAS[name].split(", "))])


class Warehouse:
    """Reads and writes the tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join(parts))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Whether the folder holds a warehouse; any other existing folder is an error."""
        files, path = self._path(self.root)
        if not files.exists(path):
            return False
        if all(files.exists(self._path(table_path(self.root, name))[1]) for name in SCHEMAS):
            return True
        raise FileExistsError(f"{self.root} exists and is no warehouse")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.root, name)).drop(PARTITION)

    def _monthly_facts(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS[FACTS]}, {PARTITION} int").parquet(table_path(self.root, FACTS))

    def facts_between(self, first_key: int, last_key: int) -> DataFrame:
        """Facts of a range of date keys; only the partitions of its months are read."""
        months = F.col(PARTITION).between(first_key // 100, last_key // 100)
        return self._monthly_facts().where(months & F.col("date_key").between(first_key, last_key)).drop(PARTITION)

    def _write(self, rows: DataFrame, root: str, name: str, mode: str) -> None:
        rows = typed(name, rows)
        writer = rows.write
        if name == FACTS:  # one task per month keeps a load from scattering small files
            months = rows.withColumn(PARTITION, F.floor(F.col("date_key") / 100).cast("int")).repartition(PARTITION)
            writer = months.write.partitionBy(PARTITION).option("partitionOverwriteMode", "dynamic")
        writer.mode(mode).parquet(table_path(root, name))

    def create(self, tables: dict[str, DataFrame], check: Callable[[Warehouse], None]) -> None:
        """Write all tables and run ``check`` on them; they appear together, or not at all if anything fails."""
        building = Warehouse(self.spark, f"{self.root}.building-{uuid.uuid4().hex}")
        files, path = self._path(building.root)
        try:
            for name in SCHEMAS:
                self._write(tables[name], building.root, name, "error")
            check(building)
            if not files.rename(path, self._path(self.root)[1]):
                raise OSError(f"cannot move the new warehouse to {self.root}")
        finally:
            if files.exists(path):
                files.delete(path, True)

    def missing(self, name: str, rows: DataFrame) -> DataFrame:
        """The given rows whose key the table doesn't have yet."""
        return typed(name, rows).join(self.read(name).select(*KEYS[name]), KEYS[name], "left_anti")

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows; facts go to their months and no other file is touched."""
        self._write(rows, self.root, name, "append")

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a dimension anew. The rows are computed before the old table goes."""
        ensure_checkpoint_dir(self.spark)
        self._write(typed(name, rows).checkpoint(), self.root, name, "overwrite")

    def change_facts(self, written: DataFrame, removed: DataFrame | None = None) -> list[int]:
        """Insert or update facts by key, and delete the keys ``removed``.

        Only months with a change are read and written again. Returns them;
        their number is bounded by the calendar.
        """
        ensure_checkpoint_dir(self.spark)
        key, month = KEYS[FACTS], F.floor(F.col("date_key") / 100).cast("int").alias("month")
        written = typed(FACTS, written).checkpoint()
        gone = written.select(*key)
        if removed is not None:
            gone = gone.unionByName(removed.select(*key)).checkpoint()
        months = sorted(r.month for r in gone.select(month).distinct().collect())
        if months:
            stored = self._monthly_facts().where(F.col(PARTITION).isin(months)).drop(PARTITION)
            kept = stored.join(gone, key, "left_anti")
            after = kept.unionByName(written).checkpoint()
            self._write(after, self.root, FACTS, "overwrite")
            left = {r.month for r in after.select(month).distinct().collect()}
            for empty in set(months) - left:  # dynamic overwrite leaves a month alone that has no row any more
                files, path = self._path(table_path(self.root, FACTS), f"{PARTITION}={empty}")
                files.delete(path, True)
        return months
