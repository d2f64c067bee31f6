"""Inputs kept as files: chart CSV with its own header per file, optional metadata, saved pages."""

import pytest

from marquee.operators.chart import cast_chart
from marquee.operators.revisions import current_chart
from marquee.sources.files import CHART_TEXT_COLUMNS, read_chart_csv, read_optional_csv, read_saved_pages


HEADER = "date,rank,title,gross_eur,admissions,cinemas,avg_per_cinema_eur,total_gross_eur"


def test_source_is_optional(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\n2024-05-01,1,Alfa,100,10,2,50,100\n")
    (tmp_path / "b.csv").write_text(HEADER + ",source\n2024-05-02,2,\"Beta, due\",200,20,4,50,300,CINETEL\n")
    rows = {r["title"]: (r["date"], r["total_gross_eur"], r["source"]) for r in read_chart_csv(spark, str(tmp_path)).collect()}
    assert rows == {"Alfa": ("2024-05-01", "100", None), "Beta, due": ("2024-05-02", "300", "CINETEL")}
    assert read_chart_csv(spark, str(tmp_path / "a.csv")).first()["source"] is None


def rows(spark, folder):
    found = read_chart_csv(spark, str(folder)).orderBy("file_name", "line_no").collect()
    return [{c: r[c] for c in CHART_TEXT_COLUMNS if r[c] is not None} for r in found]


def test_columns_go_by_each_files_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,rank,title,gross_eur,source\n2024-01-01,1,Uno,10,CINETEL\n2024-01-01,2,\"Due, \"\"tre\"\"\",9,\n")
    (tmp_path / "b.csv").write_text("title,Rank ,notes,date,gross_eur\nQuattro,1,x,2024-01-02,8\nrank,2,y,2024-01-02,7\n")
    (tmp_path / "empty.csv").write_text("")
    assert rows(spark, tmp_path) == [
        {"date": "2024-01-01", "rank": "1", "title": "Uno", "gross_eur": "10", "source": "CINETEL"},
        {"date": "2024-01-01", "rank": "2", "title": 'Due, "tre"', "gross_eur": "9"},
        {"date": "2024-01-02", "rank": "1", "title": "Quattro", "gross_eur": "8"},
        {"date": "2024-01-02", "rank": "2", "title": "rank", "gross_eur": "7"}]
    chart = {(str(r.date), r["rank"], r.source, r.title) for r in current_chart(cast_chart(read_chart_csv(spark, str(tmp_path)))).collect()}
    assert chart == {("2024-01-01", 1, "CINETEL", "Uno"), ("2024-01-01", 2, "CINEGURU", 'Due, "tre"'),
                     ("2024-01-02", 1, "CINEGURU", "Quattro"), ("2024-01-02", 2, "CINEGURU", "rank")}


def test_lines_keep_their_order_over_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("rank,date\n" + "".join(f"{i},2024-01-01\n" for i in range(3000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        table = read_chart_csv(spark, str(tmp_path))
        assert table.rdd.getNumPartitions() > 5
        assert [int(r["rank"]) for r in table.orderBy("line_no").collect()] == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_without_header_or_path_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("2024-01-01,1,Uno,10\n")
    with pytest.raises(Exception, match="no header line in"):
        read_chart_csv(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_chart_csv(spark, str(tmp_path / "none"))


def test_optional_metadata(spark, tmp_path):
    (tmp_path / "m.csv").write_text('title_norm,tmdb_id\n"a, b",5\n')
    assert [tuple(r) for r in read_optional_csv(spark, str(tmp_path / "m.csv")).collect()] == [("a, b", "5")]
    assert read_optional_csv(spark, str(tmp_path / "none.csv")) is None and read_optional_csv(spark, None) is None


def test_saved_pages(spark, tmp_path):
    (tmp_path / "one.html").write_text("<p>\nà</p>\n")
    (page,) = read_saved_pages(spark, str(tmp_path)).collect()
    assert page.url.endswith("one.html") and page.html == "<p>\nà</p>\n" and page.fetched_at is not None
