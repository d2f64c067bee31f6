"""URL rules against a direct reading, and what is learned from them."""

from marquee.llm.url_filter import judge_urls, mine_combinations

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")]
RULE_TYPE = "host string, path string, verdict string"


def judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS rule")
    found = judge_urls(pages, spark.createDataFrame(rules, RULE_TYPE)).collect()
    assert len(found) == len(urls)
    return [tuple(r)[1:] for r in sorted(found)]


def test_longest_fitting_rule(spark):
    assert judge(spark, [
        "http://A.Shop.com/en/1?x=/", "https://www.shop.com/en/1#a", "https://shop.com/EN/", "x://workshop.com/en/",
        "http://shop.com?/en/", "http://a.com", "no address", None, "", "http://b.org/q://c.com/"]) == [
        ("a.shop.com", "/en/1", "shop.com/en/", "block"), ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        ("shop.com", "/EN/", "com/", "allow"), ("workshop.com", "/en/", "com/", "allow"),
        ("shop.com", "", None, "allow"), ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.org", "/q://c.com/", None, "allow")]


def test_combinations_decide_other_urls(spark):
    rules = [("com", "/ads/", "block"), ("com", "/news/", "allow"), ("net", "/", "allow")]
    known = [f"http://h{i}.com/{part}/{i}" for i in range(40) for part in ("ads", "news")]
    known += [f"http://h{i}.net/ads/{i}" for i in range(4)]
    found = judge(spark, [*known, "http://x.org/ads/1", "http://x.org/news/1", "http://x.org/1"], rules)
    assert [r[3] for r in found[-3:]] == ["block", "allow", "allow"]  # 40 of 44 labelled ads are blocked
    assert all(r[2] is not None for r in found[:-3])


def test_mined_shares_equal_a_count(spark):
    rows = [(f"h{i % 3}.com", f"/{'ads' if i % 2 else 'news'}/{i % 5}", "block" if i % 2 and i % 5 else "allow") for i in range(120)]
    mined = mine_combinations(spark.createDataFrame(rows, RULE_TYPE), 0.05, 0.7).collect()
    baskets = [({f".{x}" for x in host.split(".")} | {f"/{x}" for x in path.split("/") if x}, verdict) for host, path, verdict in rows]
    assert {("/ads",), ("/news",)} <= {tuple(r.tokens) for r in mined}
    for r in mined:
        having = [verdict for tokens, verdict in baskets if set(r.tokens) <= tokens]
        assert r.key in r.tokens and abs(r.confidence - having.count(r.verdict) / len(having)) < 1e-9 and r.confidence >= 0.7


def test_empty_table(spark):
    assert judge(spark, []) == []
