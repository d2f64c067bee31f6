"""Article authors equal an independent parse with the standard library's HTML parser."""

import collections
import hashlib
import os
from html.parser import HTMLParser

import duckdb
import pytest

from marquee.plans import queries as Q


class AuthorParser(HTMLParser):
    """First span with class article-author (all its text), and the first author meta content."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.span_text = None
        self.meta = None
        self._depth = 0
        self._parts = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta" and self.meta is None and a.get("name") == "author":
            self.meta = a.get("content") or ""
        if tag == "span":
            if self._depth:
                self._depth += 1
            elif self.span_text is None and "article-author" in (a.get("class") or "").split():
                self._depth = 1

    def handle_endtag(self, tag):
        if tag == "span" and self._depth:
            self._depth -= 1
            if self._depth == 0:
                self.span_text = "".join(self._parts)

    def handle_data(self, data):
        if self._depth:
            self._parts.append(data)


def author_of(html):
    p = AuthorParser()
    p.feed(html)
    p.close()
    if p._depth and p.span_text is None:  # span left open at the end of the page
        p.span_text = "".join(p._parts)
    span = (p.span_text or "").strip()
    meta = (p.meta or "").strip()
    return span or meta or None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_article_authors_match_stdlib_parse(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    rows = duckdb.sql(f"SELECT DISTINCT url, fetched_at, html FROM read_parquet('{folder}/web_pages.parquet') "
                      "WHERE html IS NOT NULL AND html <> ''").fetchall()
    want = collections.Counter()
    for url, fetched_at, html in rows:
        author = author_of(html)
        digest = hashlib.sha256(author.encode("utf-8")).hexdigest()[:16] if author is not None else None
        want[(url, fetched_at, author, digest)] += 1
    got = collections.Counter((r["url"], r["fetched_at"], r["author"], r["author_hash"])
                              for r in Q.article_authors(spark, folder).collect())
    assert got == want, f"missing {list(want - got)[:3]} extra {list(got - want)[:3]}"
