"""Saved web pages: snapshots, links, authors, ranked lines, prose and grids.

HTML structure comes from UDFs over the small tree in
``marquee.functions.html_tree``; everything after that - link dating, line
formats, number cleaning, paragraph selection, header mapping, matching and
de-duplication - is native Spark column and join work. These UDFs take rows
without Arrow: Spark hands them over a hundred at a time, where an Arrow batch
would hold ten thousand whole pages in memory.

Pages are identified by (url, fetched_at, page_hash), where ``page_hash`` is
the SHA-256 of the html, so distinct fetches can be de-duplicated without
shuffling the html itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from marquee.functions import dates as D
from marquee.functions import html_tree
from marquee.functions import text as T
from marquee.functions.similarity import gestalt_ratio_udf
from marquee.operators.common import first_by

PAGE_KEY = ("url", "fetched_at", "page_hash")

# --- UDFs -------------------------------------------------------------------

ANCHORS_TYPE = Ty.ArrayType(Ty.StringType())

STRONG_TYPE = Ty.StructType([Ty.StructField("text", Ty.StringType()),
                             Ty.StructField("has_em", Ty.BooleanType())])
PARAGRAPH_TYPE = Ty.StructType([
    Ty.StructField("text", Ty.StringType()),
    Ty.StructField("strongs", Ty.ArrayType(STRONG_TYPE)),
    Ty.StructField("em", Ty.StringType()),
])
ARTICLE_TYPE = Ty.StructType([
    Ty.StructField("span_author", Ty.StringType()),
    Ty.StructField("meta_author", Ty.StringType()),
    Ty.StructField("has_body", Ty.BooleanType()),
    Ty.StructField("lines", Ty.ArrayType(Ty.StringType())),
    Ty.StructField("paragraphs", Ty.ArrayType(PARAGRAPH_TYPE)),
])
CELL_TYPE = Ty.StructType([Ty.StructField("text", Ty.StringType()),
                           Ty.StructField("strong", Ty.StringType())])
GRID_TYPE = Ty.StructType([
    Ty.StructField("has_grid", Ty.BooleanType()),
    Ty.StructField("headers", Ty.ArrayType(Ty.StringType())),
    Ty.StructField("rows", Ty.ArrayType(Ty.ArrayType(CELL_TYPE))),
])


def page_anchors(html: str | None) -> list[str]:
    return html_tree.anchors(html_tree.parse(html)) if html else []


# Spark moves filters on a result below the step that computes it and then computes it twice, for the
# filter and for the rows. It leaves non-deterministic functions where they are, so each page is parsed once.
page_anchors_udf = F.udf(page_anchors, ANCHORS_TYPE, useArrow=False).asNondeterministic()
article_parts_udf = F.udf(html_tree.article_parts, ARTICLE_TYPE, useArrow=False).asNondeterministic()
grid_parts_udf = F.udf(html_tree.grid_parts, GRID_TYPE, useArrow=False).asNondeterministic()


# --- snapshots --------------------------------------------------------------

def nonempty(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("html").isNotNull() & (F.col("html") != ""))


def with_page_hash(pages: DataFrame) -> DataFrame:
    return pages.withColumn("page_hash", F.sha2(F.col("html"), 256))


def latest_page_snapshots(web_pages: DataFrame) -> DataFrame:
    """Latest non-empty snapshot per URL (ties to the greater html) and its fetch count.

    Both are partial aggregates, so the archive URL fetched on every run is
    reduced inside each task before the shuffle.
    """
    ok = F.col("html").isNotNull() & (F.col("html") != "")
    agg = web_pages.groupBy("url").agg(
        F.max(F.when(ok, F.struct("fetched_at", "html"))).alias("s"),
        F.count("*").alias("fetches"))
    return agg.where(F.col("s").isNotNull()).select(
        "url", F.col("s.fetched_at").alias("fetched_at"), F.col("s.html").alias("html"), "fetches")


# --- links --------------------------------------------------------------------

WEEKEND_MARKERS = ("fine-settimana", "week-end")


def is_weekend_href(href: Column) -> Column:
    low = F.lower(href)
    return low.contains(WEEKEND_MARKERS[0]) | low.contains(WEEKEND_MARKERS[1])


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day.cast("string"), 2, "0"))
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), F.try_to_date(text, "yyyy-MM-dd"))


def daily_link_date(href: Column) -> Column:
    """Chart date of a daily article link, null when the link is not one.

    ``/YYYY/MM/<slug>/`` where the slug holds ``box``, any character,
    ``office``; the first Italian month name in the slug replaces the month,
    and the day is the first run of 1 or 2 digits followed by a non-digit.
    """
    pat = r"(?i)/(\d{4})/(\d{2})/(.+box.office.+)/"
    slug = F.regexp_extract(href, pat, 3)
    matched = href.rlike(pat)
    year = F.regexp_extract(href, pat, 1)
    month = F.coalesce(D.month_number_it(slug), F.regexp_extract(href, pat, 2).cast("int"))
    day_txt = F.regexp_extract(slug, r"(\d{1,2})\D", 1)
    day = F.when(day_txt != "", day_txt.cast("int"))
    return F.when(matched & ~is_weekend_href(href), _ymd(year, month, day))


def weekend_link_sunday(href: Column) -> Column:
    """Closing day of a weekend link: the last free-standing 1-2 digit number making a real date."""
    pat = r"/(\d{4})/(\d{2})/(.+)/"
    slug = F.regexp_extract(href, pat, 3)
    matched = href.rlike(pat)
    year = F.regexp_extract(href, pat, 1)
    month = F.coalesce(D.month_number_it(slug), F.regexp_extract(href, pat, 2).cast("int"))
    days = F.regexp_extract_all(slug, F.lit(r"(?<![0-9])([0-9]{1,2})(?![0-9])"), 1)
    dated = F.filter(F.transform(days, lambda d: _ymd(year, month, d.cast("int"))), lambda x: x.isNotNull())
    return F.when(matched, F.try_element_at(dated, F.lit(-1)))


def page_anchor_rows(web_pages: DataFrame) -> DataFrame:
    """Every anchor of every non-empty page with its position in the page."""
    pages = nonempty(web_pages).select("url", "fetched_at", page_anchors_udf("html").alias("hrefs"))
    return pages.select("url", "fetched_at", F.posexplode("hrefs").alias("pos", "href"))


def archive_daily_links(web_pages: DataFrame) -> DataFrame:
    """Distinct daily chart article links with their chart date."""
    hrefs = page_anchor_rows(web_pages).select("href").distinct()
    return hrefs.select("href", daily_link_date(F.col("href")).alias("date")).where(F.col("date").isNotNull())


def weekend_links(web_pages: DataFrame) -> DataFrame:
    """Distinct weekend summary links with the Sunday each closes."""
    hrefs = page_anchor_rows(web_pages).select("href").distinct().where(is_weekend_href(F.col("href")))
    sunday = weekend_link_sunday(F.col("href"))
    return hrefs.select("href", sunday.alias("sunday"),
                        F.when(sunday.isNotNull(), D.iso_weekday(sunday) == 7).alias("is_sunday"))


def weekend_article_lookup(web_pages: DataFrame) -> DataFrame:
    """Per closing day, the first weekend link in (fetch time, page url, position) order."""
    anchors = page_anchor_rows(web_pages).where(is_weekend_href(F.col("href")))
    dated = anchors.withColumn("sunday", weekend_link_sunday(F.col("href"))).where(F.col("sunday").isNotNull())
    return dated.groupBy("sunday").agg(F.min_by("href", F.struct("fetched_at", "url", "pos")).alias("href"))


# --- articles -----------------------------------------------------------------

RANK_LINE = r"(?U)^\d{1,2}\s*[.\-–]"

# Author hash to line format. Authors not listed use format A.
DEFAULT_FORMATS = {"693ae5de70c3ea16": "B", "ca77d5532d884726": "A"}


def parse_article_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct (url, fetched_at, html): author, rank lines and paragraphs.

    The page UDF runs before the de-duplication, which then shuffles only the
    small parsed columns, never the html.
    """
    parsed = with_page_hash(nonempty(pages)).select(
        "url", "fetched_at", "page_hash", article_parts_udf("html").alias("p"))
    span, meta = F.col("p.span_author"), F.col("p.meta_author")
    author = F.coalesce(F.when(span != "", span), F.when(meta != "", meta))
    out = parsed.select(
        "url", "fetched_at", "page_hash",
        author.alias("author"),
        F.col("p.has_body").alias("has_body"),
        F.filter(F.col("p.lines"), lambda s: s.rlike(RANK_LINE)).alias("rank_lines"),
        F.col("p.paragraphs").alias("paragraphs"))
    return out.dropDuplicates(list(PAGE_KEY))


def persisted_parse(pages: DataFrame) -> DataFrame:
    """:func:`parse_article_pages`, kept (memory, then disk) for plans that read it more than once.

    Entries, prose titles and the prose override all start from the parsed
    pages; without this each branch would run the HTML parse again. Only the
    extracted text is kept, never the html.
    """
    return parse_article_pages(pages).persist()


def author_hash(author: Column) -> Column:
    return F.when(author.isNotNull(), F.substring(F.sha2(author, 256), 1, 16))


def article_authors(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "fetched_at", "author", author_hash(F.col("author")).alias("author_hash"))


def format_of(hash_col: Column, formats: dict | None = None) -> Column:
    formats = DEFAULT_FORMATS if formats is None else formats
    if not formats:
        return F.lit("A")
    lookup = F.create_map(*[x for k, v in formats.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.when(hash_col.isNotNull(), F.try_element_at(lookup, hash_col)), F.lit("A"))


def format_dispatch(parsed: DataFrame, formats: dict | None = None) -> DataFrame:
    h = author_hash(F.col("author"))
    return parsed.select("url", "fetched_at", h.alias("author_hash"), format_of(h, formats).alias("format"))


def article_rank_lines(parsed: DataFrame) -> DataFrame:
    return parsed.select("url", "fetched_at", "page_hash", F.posexplode("rank_lines").alias("pos", "line")) \
        .select("url", "fetched_at", "page_hash", (F.col("pos") + 1).cast("int").alias("line_pos"), "line")


# Line formats. D is a dash, N a number with thousands marks. Groups are rank,
# title, gross, admissions (format A only), cinemas, running total.
_D = "[–\\-]"
_N = "[\\d.,]+"
FORMAT_A_STRICT = (rf"\s*(\d{{1,2}})\s*{_D}\s*(.+?)\s*{_D}\s*({_N})\s*euro\s*\(({_N})\s*spettatori\)"
                   rf"\s*{_D}\s*({_N})\s*cinema.*?tot\.\s*({_N})")
FORMAT_A_LOOSE = (rf"\s*(\d{{1,2}})\s*{_D}\s*([^–\-0-9].*?)\s*{_D}\s*({_N})\s*euro"
                  rf"(?:\s*\(({_N})\s*spettatori\))?(?:.*?({_N})\s*cinema)?.*?tot\.\s*({_N})")
FORMAT_B_STRICT = (rf"\s*(\d{{1,2}})\.\s+(.+)\s*{_D}\s*€\s*({_N})\s*{_D}\s*({_N})\s*cinema/€\s*{_N}"
                   rf"(?:\s*{_D}\s*Tot\.\s*€\s*({_N}))?")
FORMAT_B_LOOSE = (rf"\s*(\d{{1,2}})\.\s+(.+?)\s*{_D}\s*€\s*({_N})(?:.*?({_N})\s*cinema)?"
                  rf"(?:.*?Tot\.\s*€\s*({_N}))?")


def _anchored(p: str) -> str:
    return "(?isU)^(?:" + p + ")"  # s: a line may hold other line terminators than the line feed


def _number(text: Column) -> Column:
    """Digits left after deleting '.' and ',' as a long; null for anything else or overflow.

    One extract-then-cast chain, so each field's text appears once in the
    generated code.
    """
    digits = F.regexp_extract(F.regexp_replace(text, "[.,]", ""), "^([0-9]+)$", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")


_GROUPS_A = {"rank": 1, "title": 2, "gross": 3, "admissions": 4, "cinemas": 5, "total": 6}
_GROUPS_B = {"rank": 1, "title": 2, "gross": 3, "admissions": None, "cinemas": 4, "total": 5}
LINE_PATTERNS = {
    "BS": (FORMAT_B_STRICT, _GROUPS_B),
    "BL": (FORMAT_B_LOOSE, _GROUPS_B),
    "AS": (FORMAT_A_STRICT, _GROUPS_A),
    "AL": (FORMAT_A_LOOSE, _GROUPS_A),
}


def line_kind(line: Column, fmt: Column) -> Column:
    """Which pattern parses the line: the format's strict one first, then its loose one."""
    b = fmt == "B"
    return (F.when(b & line.rlike(_anchored(FORMAT_B_STRICT)), "BS")
            .when(b & line.rlike(_anchored(FORMAT_B_LOOSE)), "BL")
            .when(~b & line.rlike(_anchored(FORMAT_A_STRICT)), "AS")
            .when(~b & line.rlike(_anchored(FORMAT_A_LOOSE)), "AL"))


_FIELDS = ("rank", "title", "gross", "admissions", "cinemas", "total")
_SEP = "\u0001"


def _groups_text(line: Column, kind: Column) -> Column:
    """The chosen pattern's groups joined by a separator, in one regex pass.

    The anchored pattern is extended with ``.*$`` so that the replacement
    rewrites the whole line; groups that did not take part become empty.
    """
    expr = None
    for k, (pattern, groups) in LINE_PATTERNS.items():
        repl = _SEP.join("" if groups[f] is None else f"${groups[f]}" for f in _FIELDS)
        v = F.regexp_replace(line, _anchored(pattern) + ".*$", repl)
        expr = F.when(kind == k, v) if expr is None else expr.when(kind == k, v)
    return expr


ENTRY_COLUMNS = ("rank", "title", "gross_eur", "admissions", "cinemas", "total_gross_eur")


def chart_entries(parsed: DataFrame, formats: dict | None = None) -> DataFrame:
    """Ranked lines parsed by the page's line format; unmatched lines give no row.

    The pattern is chosen once per line, then one regex pass with that pattern
    yields all fields.
    """
    fmt = format_of(author_hash(F.col("author")), formats)
    lines = parsed.select("url", "fetched_at", "page_hash", fmt.alias("format"),
                          F.posexplode("rank_lines").alias("pos", "line"))
    kinds = lines.withColumn("kind", line_kind(F.col("line"), F.col("format"))).where(F.col("kind").isNotNull())
    split = kinds.select("url", "fetched_at", "page_hash", "pos",
                         F.split(_groups_text(F.col("line"), F.col("kind")), _SEP).alias("g"))

    def part(name):
        return F.get(F.col("g"), _FIELDS.index(name))

    title = part("title")
    return split.select(
        "url", "fetched_at", "page_hash", (F.col("pos") + 1).cast("int").alias("line_pos"),
        _number(part("rank")).alias("rank"),
        T.strip_ws(F.when(title != "", title)).alias("title"),
        _number(part("gross")).alias("gross_eur"),
        _number(part("admissions")).alias("admissions"),
        _number(part("cinemas")).alias("cinemas"),
        _number(part("total")).alias("total_gross_eur"))


def prose_titles(parsed: DataFrame) -> DataFrame:
    """Titled prose paragraphs before the first rank-like paragraph.

    With two or more strong elements the title is the first strong holding an
    em (else the first strong); with one strong, that strong; with none, the
    first em.
    """
    paras = F.col("paragraphs")
    stop = F.array_min(F.filter(
        F.transform(paras, lambda p, i: F.when(p["text"].rlike(RANK_LINE), i)), lambda x: x.isNotNull()))
    before = F.when(stop.isNull(), paras).otherwise(F.slice(paras, 1, stop))
    rows = parsed.select("url", "fetched_at", "page_hash", F.posexplode(before).alias("pos", "p"))
    strongs = F.col("p.strongs")
    n = F.size(strongs)
    with_em = F.get(F.filter(strongs, lambda s: s["has_em"]), 0)["text"]
    title = (F.when(n >= 2, F.coalesce(with_em, F.get(strongs, 0)["text"]))
             .when(n == 1, F.get(strongs, 0)["text"])
             .otherwise(F.col("p.em")))
    return (rows.select("url", "fetched_at", "page_hash", (F.col("pos") + 1).cast("int").alias("para_pos"),
                        title.alias("title"), F.col("p.text").alias("text"), (n >= 2).alias("multi_strong"))
            .where(F.col("title").isNotNull() & (F.col("title") != "")))


EURO_FIGURE = r"(?iU)([\d.,]+)\s*euro"
CINEMA_FIGURE = r"(?iU)(\d[\d.,]*)\s*(?:cinema|sala|sale)\b"


def prose_figures(titles: DataFrame) -> DataFrame:
    """The first euro amount and the first cinema count quoted in each titled paragraph."""
    def first(pat):
        v = F.regexp_extract(F.col("text"), pat, 1)
        return _number(v)

    out = titles.select("url", "fetched_at", "page_hash", "para_pos", "title",
                        first(EURO_FIGURE).alias("euro"), first(CINEMA_FIGURE).alias("cinemas"))
    def useful(c):
        return F.col(c).isNotNull() & (F.col(c) != 0)

    return out.where(useful("euro") | useful("cinemas"))


ENTRY_ID = PAGE_KEY + ("line_pos",)


def prose_match_override(entries: DataFrame, figures: DataFrame, min_ratio: float = 0.85) -> DataFrame:
    """Each entry's matching prose paragraph (if any) overrides its gross and cinemas.

    Pairs are formed only within a page. Equality and containment on the match
    keys are tested natively first; the sequence-matcher ratio runs only for
    entries left without such a match. Both sides are kept (memory, then
    disk), as several joins read them and their line patterns are costly.
    """
    e = entries.withColumn("e_key", T.title_match_key("title")).persist()
    p = figures.select(*PAGE_KEY, "para_pos", T.title_match_key("title").alias("p_key"),
                       F.col("euro").alias("p_euro"), F.col("cinemas").alias("p_cinemas")).persist()
    pairs = e.where(F.col("e_key") != "").select(*ENTRY_ID, "e_key").join(p, list(PAGE_KEY))
    contain = ((F.col("p_key") == F.col("e_key")) | F.col("e_key").contains(F.col("p_key"))
               | F.col("p_key").contains(F.col("e_key")))
    exact = (pairs.where(contain).groupBy(*ENTRY_ID).agg(F.min("para_pos").alias("para_pos")))
    rest = pairs.join(exact.select(*ENTRY_ID), list(ENTRY_ID), "left_anti")
    scored = rest.withColumn("ratio", gestalt_ratio_udf(F.col("e_key"), F.col("p_key"))) \
        .where(F.col("ratio") >= min_ratio)
    fuzzy = scored.groupBy(*ENTRY_ID).agg(
        F.min_by("para_pos", F.struct(-F.col("ratio"), F.col("para_pos"))).alias("para_pos"))
    chosen = exact.unionByName(fuzzy).join(p.drop("p_key"), list(PAGE_KEY) + ["para_pos"])
    out = e.join(chosen, list(ENTRY_ID), "left")
    gross = F.when(F.col("p_euro").isNotNull() & (F.col("p_euro") != 0), F.col("p_euro")).otherwise(F.col("gross_eur"))
    cinemas = F.coalesce(F.col("p_cinemas"), F.col("cinemas"))
    return out.select(
        *PAGE_KEY, "line_pos", "rank", "title", gross.alias("gross_eur"), "admissions",
        cinemas.alias("cinemas"), T.floor_ratio(gross, cinemas).alias("avg_per_cinema_eur"),
        "total_gross_eur", "para_pos", F.col("para_pos").isNotNull().alias("overridden"))


ARTICLE_SOURCE_NAME = "CINEGURU"
GRID_SOURCE_NAME = "CINETEL"
RAW_CHART_COLUMNS = ("date", "rank", "title", "gross_eur", "admissions", "cinemas",
                     "avg_per_cinema_eur", "total_gross_eur", "source")


def article_chart(web_pages: DataFrame, formats: dict | None = None, max_rank: int = 10) -> DataFrame:
    """Daily chart rows from the latest snapshot of every daily article page.

    Entries are overridden by prose figures, stamped with the URL's chart date
    and the article source, reduced to the first row per (date, rank, title)
    in (url, line) order, and filtered to plausible ranks and gross.
    """
    snaps = latest_page_snapshots(web_pages).where(daily_link_date(F.col("url")).isNotNull())
    parsed = persisted_parse(snaps.select("url", "fetched_at", "html"))
    entries = chart_entries(parsed, formats)
    titles = prose_titles(parsed)
    over = prose_match_override(entries, prose_figures(titles))
    dated = over.withColumn("date", daily_link_date(F.col("url")))
    rows = dated.select(*[c for c in RAW_CHART_COLUMNS if c != "source"], "url", "line_pos") \
        .withColumn("source", F.lit(ARTICLE_SOURCE_NAME))
    first = first_by(rows, ["date", "rank", "title"], ["url", "line_pos"])
    keep = F.col("rank").between(1, max_rank) & (F.col("gross_eur").isNull() | (F.col("gross_eur") >= 0))
    return first.where(keep).select(*RAW_CHART_COLUMNS)


# --- grid pages -----------------------------------------------------------------

GRID_FIELDS = ("rank", "title", "release_date", "country", "distribution",
               "gross", "attendance", "gross_total", "attendance_total")


def header_field(label: Column) -> Column:
    """Field named by a trimmed, lower-cased header label; the first rule that holds wins."""
    s = F.lower(T.strip_ws(label))
    return (F.when(s.contains("pos"), "rank")
            .when(s.contains("titolo"), "title")
            .when(s.contains("prima"), "release_date")
            .when(s.contains("nazione") | s.contains("paese"), "country")
            .when(s.contains("distribu"), "distribution")
            .when(s.contains("incasso"), F.when(s == "incasso", "gross").otherwise("gross_total"))
            .when(s.contains("presenze"), F.when(s == "presenze", "attendance").otherwise("attendance_total")))


def parse_grid_pages(grid_pages: DataFrame, keep=()) -> DataFrame:
    """Each non-empty grid page with its header positions per field and its body rows.

    The header map is computed inside the row with array functions, so it
    needs no shuffle: a later header replaces an earlier one for a field, and
    unmapped fields keep positions 0 to 8. ``keep`` names further columns to pass on.
    """
    parsed = nonempty(grid_pages).select("url", "fetched_at", "chart_date", *keep, grid_parts_udf("html").alias("g"))
    fields = F.transform(F.col("g.headers"), lambda h: header_field(h))
    positions = {}
    for default, name in enumerate(GRID_FIELDS):
        hits = F.filter(F.transform(fields, lambda f, i: F.when(f == name, i)), lambda x: x.isNotNull())
        positions[name] = F.coalesce(F.array_max(hits), F.lit(default)).cast("int")
    return parsed.select("url", "fetched_at", "chart_date", *keep,
                         F.struct(*[positions[n].alias(n) for n in GRID_FIELDS]).alias("pos"),
                         F.coalesce(F.col("g.rows"), F.array()).alias("rows"))


def grid_header_map(parsed_grid: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"pos.{n}").alias("position")) for n in GRID_FIELDS])
    return parsed_grid.select("url", "fetched_at", F.explode(pairs).alias("m")).select(
        "url", "fetched_at", "m.field", "m.position")


def grid_rows(parsed_grid: DataFrame, keep=()) -> DataFrame:
    """Typed rows of each page's first grid; short rows and non-numeric ranks drop."""
    rows = parsed_grid.select("url", "fetched_at", "chart_date", *keep, "pos", F.posexplode("rows").alias("i", "cells"))
    rows = rows.where(F.size("cells") >= 9)

    def cell(name):
        return F.get(F.col("cells"), F.col(f"pos.{name}"))

    def txt(name):
        return T.blank_to_null(cell(name)["text"])

    rank_txt = T.strip_ws(cell("rank")["text"])
    title_cell = cell("title")
    title = T.blank_to_null(F.coalesce(title_cell["strong"], title_cell["text"]))
    out = rows.select(
        "url", "fetched_at", "chart_date", *keep, (F.col("i") + 1).cast("int").alias("row_pos"),
        F.when(rank_txt.rlike("^[+-]?[0-9]+$"), rank_txt.try_cast("long")).alias("rank"),
        title.alias("title"),
        T.day_month_year_to_iso(cell("release_date")["text"]).alias("release_date"),
        txt("country").alias("country"), txt("distribution").alias("distribution"),
        T.italian_whole_number(cell("gross")["text"], strip_euro=True).alias("gross"),
        T.italian_whole_number(cell("attendance")["text"], strip_euro=False).alias("attendance"),
        T.italian_whole_number(cell("gross_total")["text"], strip_euro=True).alias("gross_total"),
        T.italian_whole_number(cell("attendance_total")["text"], strip_euro=False).alias("attendance_total"))
    return out.where(F.col("rank").isNotNull())


GRID_ROW_COLUMNS = ("url", "chart_date", "row_pos", "rank", "title", "release_date", "country",
                    "distribution", "gross", "attendance", "gross_total", "attendance_total")


def conform_source_rows(rows: DataFrame) -> DataFrame:
    """Grid rows in the raw chart shape, source CINETEL, no cinema count."""
    return rows.select(
        "url", "row_pos", F.col("chart_date").alias("date"), "rank", "title",
        F.col("gross").alias("gross_eur"), F.col("attendance").alias("admissions"),
        F.lit(None).cast("long").alias("cinemas"), F.lit(None).cast("long").alias("avg_per_cinema_eur"),
        F.col("gross_total").alias("total_gross_eur"), F.lit(GRID_SOURCE_NAME).alias("source"))


def grid_chart(grid_pages: DataFrame, max_rank: int = 10) -> DataFrame:
    """Grid chart rows: ranks 1 to ``max_rank``, first per (date, rank, title) by fetch, url, row."""
    rows = grid_rows(parse_grid_pages(grid_pages)).where(F.col("rank").between(1, max_rank))
    shaped = rows.select(
        "fetched_at", "url", "row_pos", F.col("chart_date").alias("date"), "rank", "title",
        F.col("gross").alias("gross_eur"), F.col("attendance").alias("admissions"),
        F.lit(None).cast("long").alias("cinemas"), F.lit(None).cast("long").alias("avg_per_cinema_eur"),
        F.col("gross_total").alias("total_gross_eur"), F.lit(GRID_SOURCE_NAME).alias("source"))
    first = first_by(shaped, ["date", "rank", "title"], ["fetched_at", "url", "row_pos"])
    return first.select(*RAW_CHART_COLUMNS)


def source_failover(articles: DataFrame, grid: DataFrame) -> DataFrame:
    """Article rows plus grid rows for dates that have no article row.

    The article rows are kept, as their dates and the result both need them.
    """
    articles = articles.persist()
    article_dates = articles.select("date").distinct()
    fallback = grid.join(article_dates, "date", "left_anti")
    return (articles.withColumn("fallback", F.lit(False))
            .unionByName(fallback.withColumn("fallback", F.lit(True))))


def ingest_routes(web_pages: DataFrame, grid_pages: DataFrame, start, end) -> DataFrame:
    """Per date in the range: which inputs exist and which ingest path runs."""
    spark = web_pages.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    art = (nonempty(web_pages).select(daily_link_date(F.col("url")).alias("date"))
           .where(F.col("date").isNotNull()).distinct().withColumn("has_article", F.lit(True)))
    grid = (nonempty(grid_pages).select(F.col("chart_date").alias("date")).distinct()
            .withColumn("has_grid", F.lit(True)))
    joined = days.join(art, "date", "left").join(grid, "date", "left")
    has_a = F.coalesce("has_article", F.lit(False))
    has_g = F.coalesce("has_grid", F.lit(False))
    wd = D.iso_weekday("date")
    route = (F.when(wd == 6, "deferred").when(wd == 7, "sunday")
             .when(has_a, "article").when(has_g, "grid").otherwise("none"))
    return joined.select("date", has_a.alias("has_article"), has_g.alias("has_grid"), route.alias("route"))
