"""Distributed building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir


def first_by(df: DataFrame, keys, order_cols, descending: bool = False) -> DataFrame:
    """One whole row per key: the row that sorts first (or last) by ``order_cols``.

    Written as ``groupBy(keys).agg(min_by(row, order))`` instead of a window,
    so partial aggregation runs before the shuffle and a hot key never lands
    whole in one task. Null keys form their own group. ``order_cols`` must not
    be null (rows with a null order are never picked).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others]) if others else F.lit(1)
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_cols])
    pick = F.max_by(row, order) if descending else F.min_by(row, order)
    out = df.groupBy(*keys).agg(pick.alias("_row"))
    if not others:
        return out.select(*keys)
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def smallest_k(df: DataFrame, keys, value: str, k: int, salt_buckets: int = 16,
               out: str = "values") -> DataFrame:
    """The ``k`` smallest values per key, repeats kept, as a sorted array.

    Counts per (key, value) are taken first (partial aggregation), then each
    key is split into ``salt_buckets`` groups by a hash of the value, a window
    keeps the k smallest values in each, and only those k * buckets rows per
    key are combined. No group is ever collected whole.
    """
    keys = list(keys)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    salted = counted.withColumn("_salt", F.pmod(F.xxhash64(F.col(value)), F.lit(salt_buckets)))
    w = Window.partitionBy(*keys, "_salt").orderBy(F.col(value))
    local = salted.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    merged = local.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))).alias("_vs"))
    expanded = F.flatten(F.transform(
        F.col("_vs"), lambda s: F.array_repeat(s["v"], F.least(s["n"], F.lit(k)).cast("int"))))
    return merged.select(*keys, F.slice(expanded, 1, k).alias(out))


def dense_rank_total(df: DataFrame, order_cols, out: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total order without a single-task window.

    Range partitioning sorts the rows across tasks; each task numbers its own
    rows and adds the row count of all earlier partitions (one small row per
    partition). The partitioned rows are checkpointed first: partition borders
    come from a sample, so counts and numbers must read the same copy. When ``order_cols`` is a total order the numbers do not depend
    on where the partition boundaries fall, so keys built from them are
    deterministic.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w))
    counts = local.groupBy("_pid").agg(F.count("*").alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(F.broadcast(offsets), "_pid")
    return (joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_offset"))
