"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_dir, make_importable_on_workers

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Parquet tables of one job under the session's checkpoint folder.

    A saved table cuts the lineage: a lost executor costs only the tasks that
    read it, not the work before it. Tables stay until released, because the
    DataFrame a job returns may still read them.
    """

    def __init__(self, spark: SparkSession, label: str, free_shuffles: bool = False):
        """With ``free_shuffles`` the shuffle files behind a table go once it is saved, as nothing reads them any more."""
        make_importable_on_workers(spark)
        self._free_shuffles = free_shuffles
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(_FREE_SHUFFLES)
        self.spark.conf.set(_FREE_SHUFFLES, self._free_shuffles or before == "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(_FREE_SHUFFLES, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark._jvm
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
