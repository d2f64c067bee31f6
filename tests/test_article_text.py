"""Ranked lines and prose titles equal a flat event-stream reading of each article body."""

import collections
import os
import re
from html.parser import HTMLParser

import duckdb
import pytest

from marquee.plans import queries as Q

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BODY_CLASS = re.compile(r"entry-content|post-content|article-content", re.I)
RANKED = re.compile(r"\d{1,2}\s*[.\-–]")


class Events(HTMLParser):
    """Start, end and text events, each start paired with the index of its end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.events, self.open, self.end_of = [], [], {}

    def _close_to(self, tag):
        while self.open:
            idx, name = self.open.pop()
            self.end_of[idx] = len(self.events)
            self.events.append(("end", name, None))
            if name == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "p" and any(name == "p" for _, name in self.open):
            self._close_to("p")
        idx = len(self.events)
        self.events.append(("start", tag, dict(attrs)))
        if tag in VOID:
            self.end_of[idx] = idx
        else:
            self.open.append((idx, tag))

    def handle_endtag(self, tag):
        if any(name == tag for _, name in self.open):
            self._close_to(tag)

    def handle_data(self, data):
        self.events.append(("text", data, None))

    def finish(self):
        self.close()
        self._close_to(None)
        return self


def body_range(ev):
    starts = [i for i, e in enumerate(ev.events) if e[0] == "start"]
    for i in starts:
        tag, attrs = ev.events[i][1], ev.events[i][2]
        if tag == "div" and BODY_CLASS.search(attrs.get("class") or ""):
            return i, ev.end_of[i]
    for i in starts:
        if ev.events[i][1] == "article":
            return i, ev.end_of[i]
    return None


def texts(ev, lo, hi):
    return [e[1] for e in ev.events[lo:hi] if e[0] == "text"]


def joined(ev, lo, hi):
    return "".join(t.strip() for t in texts(ev, lo, hi))


def read_page(html):
    ev = Events()
    ev.feed(html)
    ev.finish()
    found = body_range(ev)
    if found is None:
        return [], []
    lo, hi = found
    lines = [s.strip() for s in "\n".join(texts(ev, lo, hi)).splitlines()]
    ranked = [s for s in lines if RANKED.match(s)]
    prose = []
    paras = [i for i in range(lo, hi) if ev.events[i][0] == "start" and ev.events[i][1] == "p"]
    for pos, p in enumerate(paras, start=1):
        end = ev.end_of[p]
        text = joined(ev, p, end)
        if RANKED.match(text):
            break
        inner = [i for i in range(p + 1, end) if ev.events[i][0] == "start"]
        strongs = [i for i in inner if ev.events[i][1] == "strong"]
        ems = [i for i in inner if ev.events[i][1] == "em"]
        if len(strongs) >= 2:
            with_em = [s for s in strongs if any(s < e < ev.end_of[s] for e in ems)]
            pick, multi = (with_em or strongs)[0], True
        elif strongs:
            pick, multi = strongs[0], False
        elif ems:
            pick, multi = ems[0], False
        else:
            continue
        title = joined(ev, pick, ev.end_of[pick])
        if title:
            prose.append((pos, title, text, multi))
    return ranked, prose


def expected(folder):
    pages = duckdb.sql(f"SELECT DISTINCT url, fetched_at, html FROM read_parquet('{folder}/web_pages.parquet') "
                       "WHERE html IS NOT NULL AND html <> ''").fetchall()
    lines, prose = collections.Counter(), collections.Counter()
    for url, fetched_at, html in pages:
        ranked, paras = read_page(html)
        for pos, line in enumerate(ranked, start=1):
            lines[(url, fetched_at, pos, line)] += 1
        for row in paras:
            prose[(url, fetched_at, *row)] += 1
    return lines, prose


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rank_lines_and_prose_titles(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    want_lines, want_prose = expected(folder)
    got_lines = collections.Counter((r["url"], r["fetched_at"], r["line_pos"], r["line"])
                                    for r in Q.article_rank_lines(spark, folder).collect())
    got_prose = collections.Counter((r["url"], r["fetched_at"], r["para_pos"], r["title"], r["text"], r["multi_strong"])
                                    for r in Q.prose_titles(spark, folder).collect())
    assert sum(want_lines.values()) > 0 and sum(want_prose.values()) > 0
    for want, got in ((want_lines, got_lines), (want_prose, got_prose)):
        missing, extra = want - got, got - want
        assert not missing and not extra, f"missing {list(missing)[:2]} extra {list(extra)[:2]}"
