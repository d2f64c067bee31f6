"""Daily and weekend article links equal a direct reading of every anchor with the stated URL rules."""

import datetime as dt
import os
import re
from html.parser import HTMLParser

import duckdb
import pytest

from marquee.plans import queries as Q

MONTHS = ("gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno", "luglio", "agosto", "settembre",
          "ottobre", "novembre", "dicembre")
MONTH_RE = re.compile("(" + "|".join(MONTHS) + ")", re.I)
DAILY_RE = re.compile(r"/(\d{4})/(\d{2})/(.+box.office.+)/", re.I | re.S)
ANY_RE = re.compile(r"/(\d{4})/(\d{2})/(.+)/", re.S)


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href" and v is not None:
                    self.hrefs.append(v)
                    break


def all_hrefs(folder):
    rows = duckdb.sql(f"SELECT html FROM read_parquet('{folder}/web_pages.parquet') "
                      "WHERE html IS NOT NULL AND html <> ''").fetchall()
    out = set()
    for (html,) in rows:
        p = Anchors()
        p.feed(html)
        p.close()
        out.update(p.hrefs)
    return out


def _date(year, month, day):
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _month(slug, fallback):
    m = MONTH_RE.search(slug)
    return MONTHS.index(m.group(1).lower()) + 1 if m else int(fallback)


def is_weekend(href):
    low = href.lower()
    return "fine-settimana" in low or "week-end" in low


def daily_date(href):
    m = DAILY_RE.search(href)
    if not m:
        return None
    slug = m.group(3)
    d = re.search(r"(\d{1,2})\D", slug)
    return _date(int(m.group(1)), _month(slug, m.group(2)), int(d.group(1))) if d else None


def weekend_sunday(href):
    m = ANY_RE.search(href)
    if not m:
        return None
    slug = m.group(3)
    year, month = int(m.group(1)), _month(slug, m.group(2))
    days = [x for x in (_date(year, month, int(g)) for g in re.findall(r"(?<!\d)(\d{1,2})(?!\d)", slug)) if x]
    return days[-1] if days else None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_links_match_direct_reading(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    hrefs = all_hrefs(folder)
    want_daily = {h: daily_date(h) for h in hrefs if not is_weekend(h)}
    want_daily = {h: d for h, d in want_daily.items() if d is not None}
    want_weekend = {}
    for h in hrefs:
        if is_weekend(h):
            s = weekend_sunday(h)
            want_weekend[h] = (s, None if s is None else s.isoweekday() == 7)
    got_daily = {r["href"]: r["date"] for r in Q.archive_daily_links(spark, folder).collect()}
    got_weekend = {r["href"]: (r["sunday"], r["is_sunday"]) for r in Q.weekend_links(spark, folder).collect()}
    assert got_daily == want_daily
    assert got_weekend == want_weekend
