"""Verdicts on URLs from a list of rules and, beyond it, from mined token combinations.

A rule names a host and the start of a path; it fits that host, all of its
subdomains and every path that starts so. URLs that the list decides serve as
labels: FP-growth finds combinations of URL tokens that almost always come
with one verdict, and these judge the URLs that no rule fits. Each combination
is posted under its rarest token, so a URL meets only combinations that share
one of its tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct labels of the host, each with a dot before it, and words of the path, each after a slash."""
    labels = F.transform(F.filter(F.split(host, r"\."), lambda x: x != ""), lambda x: F.concat(F.lit("."), x))
    words = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: x != ""),
                        lambda x: F.concat(F.lit("/"), x))
    return F.array_distinct(F.concat(labels, words))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule (host, path, verdict) that fits each distinct (host, path), if any.

    Returns host, path, rule (host and path of the rule) and verdict. Of
    equally long rules the first in the alphabet counts, 'allow' before 'block'.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "verdict")
    fits = (addresses.select("host", "path", F.explode(suffixes).alias("suffix")).join(listed, "suffix")
            .where(F.col("path").startswith(F.col("start")))
            .withColumn("rule", F.concat("suffix", "start")))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def mine_combinations(labelled: DataFrame, min_support: float = 0.005, min_confidence: float = 0.9,
                      min_urls: int = 20) -> DataFrame:
    """Token combinations that go with a verdict, mined from (host, path, verdict).

    A combination must occur in ``min_support`` of all labelled URLs, and in
    ``min_urls`` of them, together with its verdict, which at least
    ``min_confidence`` of the URLs that hold it must have. Returns key (its rarest token), tokens, verdict, confidence
    and support. Their number depends on the two shares, not on the number of
    URLs.
    """
    baskets = labelled.select(F.concat(url_tokens(F.col("host"), F.col("path")), F.array("verdict")).alias("items"))
    n = labelled.count()
    model = FPGrowth(minSupport=min(1.0, max(min_support, min_urls / n)), minConfidence=min_confidence).fit(baskets)
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("key"), "freq")
    found = (model.associationRules
             .where(F.col("consequent")[0].isin(ALLOW, BLOCK) & (F.round(F.col("support") * n) >= min_urls))
             .select(F.array_sort("antecedent").alias("tokens"), F.col("consequent")[0].alias("verdict"), "confidence",
                     "support"))
    posted = found.withColumn("key", F.explode("tokens")).join(single, "key")
    names = ("tokens", "verdict", "confidence", "support")
    return posted.groupBy(*names).agg(F.min_by("key", F.struct("freq", "key")).alias("key"))


def judge_by_combinations(addresses: DataFrame, combinations: DataFrame) -> DataFrame:
    """Verdict of the surest combination that each (host, path) holds; without one there is no row.

    Equally sure ones: the more frequent first, then 'allow'.
    """
    own = url_tokens(F.col("host"), F.col("path"))
    held = (addresses.select("host", "path", own.alias("own")).withColumn("key", F.explode("own"))
            .join(combinations, "key").where(F.size(F.array_except("tokens", "own")) == 0))
    surest = F.min_by("verdict", F.struct(-F.col("confidence"), -F.col("support"), "verdict"))
    return held.groupBy("host", "path").agg(surest.alias("verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", id_col: str = "page_id",
               min_support: float = 0.005, min_confidence: float = 0.9, min_urls: int = 20) -> DataFrame:
    """Host, path, fitting rule (null without one) and verdict of every URL.

    A URL that neither a rule nor a mined combination decides is allowed, as
    is a null URL. Each distinct address is judged once. Rows are kept as they
    are, repeated ids included; other columns are left out.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    addresses = scratch.save(split.select("host", "path").distinct(), "addresses")
    listed = scratch.save(fitting_rules(addresses, rules), "listed")
    rest = addresses.join(listed, ["host", "path"], "left_anti")
    if listed.isEmpty():
        mined = rest.select("host", "path", F.lit(ALLOW).alias("verdict"))
    else:
        combinations = scratch.save(mine_combinations(listed, min_support, min_confidence, min_urls), "combinations")
        mined = judge_by_combinations(rest, combinations)
    verdicts = listed.unionByName(mined.withColumn("rule", F.lit(None).cast("string")))
    return split.join(verdicts, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
