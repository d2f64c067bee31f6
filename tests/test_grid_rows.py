"""Grid rows equal a standard-library reading of every grid page's first data table."""

import collections
import os
import re
from html.parser import HTMLParser

import duckdb
import pytest

from marquee.plans import queries as Q

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
FIELDS = ("rank", "title", "release_date", "country", "distribution",
          "gross", "attendance", "gross_total", "attendance_total")
LONG_MAX = 2 ** 63 - 1


class Node:
    def __init__(self, tag, attrs):
        self.tag, self.classes, self.kids = tag, (dict(attrs).get("class") or "").split(), []

    def text(self):
        return "".join(k if isinstance(k, str) else k.text() for k in self.kids)

    def walk(self):
        for k in self.kids:
            if isinstance(k, Node):
                yield k
                yield from k.walk()

    def first(self, pred):
        return next((n for n in self.walk() if pred(n)), None)


class Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [])
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs)
        self.stack[-1].kids.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        if any(n.tag == tag for n in self.stack[1:]):
            while self.stack.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.stack[-1].kids.append(data)


def field_of(label):
    s = label.strip().lower()
    if "pos" in s:
        return "rank"
    if "titolo" in s:
        return "title"
    if "prima" in s:
        return "release_date"
    if "nazione" in s or "paese" in s:
        return "country"
    if "distribu" in s:
        return "distribution"
    if "incasso" in s:
        return "gross" if s == "incasso" else "gross_total"
    if "presenze" in s:
        return "attendance" if s == "presenze" else "attendance_total"
    return None


def blank(s):
    s = None if s is None else s.strip()
    return s or None


def number(s, euro):
    s = s.strip()
    if euro and s.startswith("€"):
        s = s[1:]
    s = re.sub(r"[.,\s]", "", s)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -LONG_MAX - 1 <= v <= LONG_MAX else None


def iso(s):
    s = blank(s)
    if s is None:
        return None
    m = re.search(r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})", s)
    if m is None:
        return s
    return f"{m.group(3)}-{int(m.group(2)):02d}-{int(m.group(1)):02d}"


def first_table(html):
    tree = Tree()
    tree.feed(html)
    tree.close()
    return tree.root.first(lambda n: n.tag == "ngx-datatable")


def positions(table):
    """Default positions 0 to 8; a later header naming a field replaces an earlier one."""
    pos = {name: i for i, name in enumerate(FIELDS)}
    if table is not None:
        for i, h in enumerate(n for n in table.walk() if n.tag == "datatable-header-cell"):
            f = field_of(h.text())
            if f is not None:
                pos[f] = i
    return pos


def read_page(url, chart_date, html):
    table = first_table(html)
    if table is None:
        return []
    pos = positions(table)
    out = []
    for r, row in enumerate(n for n in table.walk() if n.tag == "datatable-body-row"):
        cells = []
        for c in (n for n in row.walk() if n.tag == "datatable-body-cell"):
            label = c.first(lambda n: "datatable-body-cell-label" in n.classes)
            strong = c.first(lambda n: n.tag == "strong")
            cells.append(((label or c).text().strip(), None if strong is None else strong.text().strip()))
        if len(cells) < 9:
            continue
        get = {f: cells[pos[f]] if pos[f] < len(cells) else (None, None) for f in FIELDS}
        rank_txt = (get["rank"][0] or "").strip()
        if not re.fullmatch(r"[+-]?[0-9]+", rank_txt) or number(rank_txt, False) is None:
            continue
        title_text, title_strong = get["title"]
        out.append((url, chart_date, r + 1, int(rank_txt),
                    blank(title_strong if title_strong is not None else title_text),
                    iso(get["release_date"][0]), blank(get["country"][0]), blank(get["distribution"][0]),
                    number(get["gross"][0] or "", True), number(get["attendance"][0] or "", False),
                    number(get["gross_total"][0] or "", True), number(get["attendance_total"][0] or "", False)))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_grid_rows_match_direct_reading(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    pages = duckdb.sql(f"SELECT url, chart_date, html FROM read_parquet('{folder}/grid_pages.parquet') "
                       "WHERE html IS NOT NULL AND html <> ''").fetchall()
    expected = collections.Counter(row for page in pages for row in read_page(*page))
    got = collections.Counter(tuple(r) for r in Q.grid_rows(spark, folder).collect())
    assert expected, "the grid pages should hold rows"
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_grid_header_map_matches_direct_reading(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    pages = duckdb.sql(f"SELECT url, fetched_at, html FROM read_parquet('{folder}/grid_pages.parquet') "
                       "WHERE html IS NOT NULL AND html <> ''").fetchall()
    expected = collections.Counter((url, fetched, f, p) for url, fetched, html in pages
                                   for f, p in positions(first_table(html)).items())
    got = collections.Counter(tuple(r) for r in Q.grid_header_map(spark, folder).collect())
    assert got == expected


def null_first(v):
    return (v is not None, v)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_grid_chart_keeps_earliest_fetch_per_date_rank_title(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    pages = duckdb.sql(f"SELECT url, fetched_at, chart_date, html FROM read_parquet('{folder}/grid_pages.parquet') "
                       "WHERE html IS NOT NULL AND html <> ''").fetchall()
    best = {}
    for url, fetched, chart_date, html in pages:
        for row in read_page(url, chart_date, html):
            rank, title = row[3], row[4]
            if not 1 <= rank <= 10:
                continue
            order = (null_first(fetched), url, row[2])
            key = (chart_date, rank, title)
            if key not in best or order < best[key][0]:
                best[key] = (order, row)
    expected = collections.Counter(
        (r[1], r[3], r[4], r[8], r[9], None, None, r[10], "CINETEL") for _, r in best.values())
    got = collections.Counter(tuple(r) for r in Q.ingest_grid(spark, folder).collect())
    assert expected, "the grid pages should hold ranks 1 to 10"
    assert got == expected
