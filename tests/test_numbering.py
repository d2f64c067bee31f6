"""Rows numbered in a total order keep distinct, gapless numbers at any size."""

from pyspark.sql import functions as F

from marquee.operators.common import dense_rank_total


def test_ranks_are_complete_for_many_rows(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("order"), F.repeat(F.lit("x"), 20).alias("extra"))
    ranked = dense_rank_total(rows, ["order"])
    n, distinct, least, most = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert (n, distinct, least, most) == (200_000, 200_000, 1, 200_000)
    by_order = ranked.orderBy("order").limit(3).select("rank").collect()
    assert [r[0] for r in by_order] == [1, 2, 3]
