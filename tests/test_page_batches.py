"""Whole pages reach the parsers in small groups; a batch of ten thousand would fill a worker's memory."""

import gc

import pytest

from marquee.functions import html_tree
from marquee.operators import pages as P


@pytest.mark.parametrize("parser", ["page_anchors_udf", "article_parts_udf", "grid_parts_udf"])
def test_parsers_take_no_arrow_batches(spark, parser):
    pages = spark.createDataFrame([("<a href='/x'>made up</a>",), (None,)], "html string")
    parsed = pages.select(getattr(P, parser)("html").alias("found"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert len(parsed.collect()) == 2


def test_a_read_page_leaves_nothing_to_the_garbage_collector():
    html = "<div class='entry-content'><p>made up <strong>page<p>with <em>open</em> tags</div>" * 20
    gc.collect()
    gc.disable()
    try:
        assert html_tree.article_parts(html)["paragraphs"] and html_tree.grid_parts(html)
        assert gc.collect() == 0
    finally:
        gc.enable()
