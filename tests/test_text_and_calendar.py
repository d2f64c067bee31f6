import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import dates as D
from marquee.functions import text as T


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_italian_numbers(spark):
    for text, want in [("€ 3.004.090", 3004090), ("€81", 81), ("12.345.678,", 12345678), ("\u00a0 6\t050 ", 6050),
                       ("+17", 17), ("-2.5", -25), ("€", None), ("12 mila", None), ("€€5", None), (" \t", None),
                       (None, None), ("99999999999999999999", None)]:
        assert one(spark, T.italian_whole_number, text) == want, text


def test_decimal_whole_numbers(spark):
    for text, want in [("12.000", 12), ("+3", 3), ("\t88 ", 88), ("0.50", None), ("8.", None), ("1e3", None), (None, None)]:
        assert one(spark, T.decimal_whole_number, text) == want, text


def test_dates(spark):
    for text, want in [("2024-02-29", dt.date(2024, 2, 29)), ("2023-02-29", None), (" 2019-11-05 ", dt.date(2019, 11, 5)),
                       ("2019-11-5", None), ("05/11/2019", None), (None, None)]:
        assert one(spark, T.iso_date, text) == want, text
    for text, want in [("5/11/2019", "2019-11-05"), ("05-1-2020", "2020-01-05"), ("2021-08-14", "2021-08-14"),
                       ("presto", "presto")]:
        assert one(spark, T.day_month_year_to_iso, text) == want, text


def test_title_keys(spark):
    # tab and no-break space inside a made-up title
    assert one(spark, T.title_norm, "  Film\tALPHA  Due ") == "film alpha due"
    assert one(spark, T.title_norm, None) is None
    a = one(spark, T.title_match_key, "Sette lune – il ritorno")
    b = one(spark, T.title_match_key, "SETTE LUNE: il ritorno")
    assert a == b == "sette lune il ritorno"
    assert one(spark, T.title_match_key, None) == ""
    twice = one(spark, lambda c: T.title_norm(T.title_norm(c)), " A  b ")
    assert twice == one(spark, T.title_norm, " A  b ")


def test_ratios(spark):
    df = spark.createDataFrame([(1000000, 40000, 900), (203, 200, 0), (1, 8, 0), (0, 5, 5)], "g long, a long, c long")
    rows = df.select(T.cents_ratio("g", "a").alias("p"), T.cents_ratio("g", "c").alias("q"),
                     T.floor_ratio("g", "c").alias("f")).collect()
    assert rows[0]["p"] == 25.0 and rows[0]["q"] == 1111.11 and rows[0]["f"] == 1111
    assert rows[1]["p"] == 1.01 and rows[1]["q"] is None and rows[1]["f"] is None
    assert rows[2]["p"] == 0.12
    assert rows[3]["p"] == 0.0 and rows[3]["f"] is None


def test_easter_and_holidays(spark):
    days = [dt.date(2015, 4, 5), dt.date(2024, 3, 31), dt.date(2026, 4, 5), dt.date(2035, 3, 25),
            dt.date(2011, 4, 25), dt.date(2026, 4, 6), dt.date(2026, 12, 26), dt.date(2026, 3, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["h"] for r in df.select("d", D.holiday_name("d").alias("h")).collect()}
    assert got[dt.date(2015, 4, 5)] == "Pasqua"
    assert got[dt.date(2024, 3, 31)] == "Pasqua"
    assert got[dt.date(2026, 4, 5)] == "Pasqua"
    assert got[dt.date(2035, 3, 25)] == "Pasqua"
    assert got[dt.date(2011, 4, 25)] == "Festa della Liberazione"
    assert got[dt.date(2026, 4, 6)] == "Pasquetta"
    assert got[dt.date(2026, 12, 26)] == "Santo Stefano"
    assert got[dt.date(2026, 3, 3)] is None


def test_easter_dates(spark):
    # Published dates of Easter, the earliest (22 March) and latest (25 April) possible ones among them.
    known = {1818: (3, 22), 1943: (4, 25), 1999: (4, 4), 2000: (4, 23), 2008: (3, 23), 2011: (4, 24), 2016: (3, 27),
             2019: (4, 21), 2020: (4, 12), 2021: (4, 4), 2022: (4, 17), 2023: (4, 9), 2024: (3, 31), 2025: (4, 20),
             2027: (3, 28), 2030: (4, 21), 2038: (4, 25)}
    years = spark.createDataFrame([(y,) for y in known], "y int")
    got = {r["y"]: r["e"] for r in years.select("y", D.easter_sunday(F.col("y")).alias("e")).collect()}
    assert got == {y: dt.date(y, *day) for y, day in known.items()}


def test_cinema_week(spark):
    df = spark.createDataFrame([(dt.date(2027, 1, 5),), (dt.date(2026, 3, 12),), (dt.date(2026, 3, 15),)], "d date")
    rows = df.select("d", D.week_start_thursday("d").alias("w"), D.cinema_week("d").alias("n"),
                     D.next_sunday("d").alias("s")).collect()
    assert rows[0]["w"] == dt.date(2026, 12, 31) and rows[0]["n"] == 53
    assert rows[1]["w"] == dt.date(2026, 3, 12) and rows[1]["s"] == dt.date(2026, 3, 15)
    assert rows[2]["w"] == dt.date(2026, 3, 12)
