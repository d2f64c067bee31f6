"""Readers for raw inputs kept as files rather than tables.

* Chart CSV files become rows shaped like the ``chart_csv`` table: every value
  as text, the file path as ``file_name`` and the file's modification time as
  ``written_at``. Each file names its columns in its own header line, so their
  order may differ and optional ones may be absent. ``line_no`` rises with the
  lines of a file but leaves gaps.
* Saved HTML pages (one page per file) become rows shaped like the
  ``web_pages`` table: path as ``url``, modification time as ``fetched_at``.
  One page per task is fine because each file is one small page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CHART_TEXT_COLUMNS = ("date", "rank", "title", "gross_eur", "admissions", "cinemas",
                      "avg_per_cinema_eur", "total_gross_eur", "source")


MAX_COLUMNS = 32


def read_chart_csv(spark: SparkSession, path: str) -> DataFrame:
    """Chart CSV files as text columns plus file name, line order and write time.

    Values go by the names in each file's first header line (a line that holds
    ``date`` and ``rank``); further header lines are left out, as are unknown
    columns. A column that a file lacks is null. A file with lines but no
    header fails the job, and so does a missing path.
    """
    schema = StructType([StructField(f"_{i}", StringType()) for i in range(MAX_COLUMNS)])
    fields = F.array(*[F.col(f"_{i}") for i in range(MAX_COLUMNS)])
    # The byte at which a split starts, then the row within its task: both rise along a file.
    place = F.shiftleft(F.col("_metadata.file_block_start"), 24) + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    lines = spark.read.option("escape", '"').schema(schema).csv(path).select(
        F.col("_metadata.file_path").alias("file_name"), place.alias("line_no"), fields.alias("fields"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"))
    names = F.transform("fields", lambda name: F.lower(F.regexp_replace(name, r"^\uFEFF|(?U)\s", "")))
    is_header = F.array_contains(F.array_compact(names), "date") & F.array_contains(F.array_compact(names), "rank")
    headers = lines.where(is_header).groupBy("file_name").agg(F.min_by(names, "line_no").alias("names"))
    named = lines.where(~is_header).join(headers, "file_name", "left")
    known = F.when(F.col("names").isNull(), F.raise_error(F.concat(F.lit("no header line in "), "file_name")).cast("array<string>")
                   ).otherwise(F.col("names"))
    position = {c: F.array_position(known, c) for c in CHART_TEXT_COLUMNS}
    return named.select("file_name", "line_no", *[
        F.when(at > 0, F.get("fields", (at - 1).cast("int"))).alias(c) for c, at in position.items()], "written_at")


def read_optional_csv(spark: SparkSession, path: str | None) -> DataFrame | None:
    """A CSV file with a header line; a missing or unset path gives None, and the join with it is skipped."""
    if not path:
        return None
    try:
        return spark.read.option("header", True).option("escape", '"').csv(path)
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages, one HTML document per file, shaped like ``web_pages``."""
    pages = spark.read.text(path, wholetext=True)
    return pages.select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
        F.col("value").alias("html"))
