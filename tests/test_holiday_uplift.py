"""Holiday uplift equals a direct day-by-day computation over the preferred facts."""

import datetime as dt
import os

import duckdb
import pytest

from marquee.plans import queries as Q

# Italian public holidays as (month, day), plus Easter Sunday and Monday.
FIXED = {(1, 1), (1, 6), (4, 25), (5, 1), (6, 2), (8, 15), (11, 1), (12, 8), (12, 25), (12, 26)}

PREFERRED_DAILY = """
WITH f AS (
  SELECT DISTINCT f.date_key, lower(d.title_cineguru) AS title_lower, f.film_key, f.source_key, f.gross_eur
  FROM fact_box_office_daily f JOIN dim_film d ON d.film_key = f.film_key
), p AS (
  SELECT *, row_number() OVER (PARTITION BY date_key, title_lower
                               ORDER BY CASE WHEN source_key = 2 THEN 0 ELSE 1 END, film_key) AS rn
  FROM f
)
SELECT strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS day, sum(gross_eur)::BIGINT
FROM p WHERE rn = 1 GROUP BY 1
"""


def easter(year):
    """Gregorian Easter Sunday by the anonymous (Meeus) computation."""
    a, b, c = year % 19, year // 100, year % 100
    d, e = b // 4, b % 4
    g = (8 * b + 13) // 25
    h = (19 * a + b - d - g + 15) % 30
    i, k = c // 4, c % 4
    m = (32 + 2 * e + 2 * i - h - k) % 7
    n = (a + 11 * h + 22 * m) // 451
    month = (h + m - 7 * n + 90) // 25
    day = (h + m - 7 * n + 33 * month + 19) % 32
    return dt.date(year, month, day)


def is_holiday(day):
    e = easter(day.year)
    return (day.month, day.day) in FIXED or day in (e, e + dt.timedelta(days=1))


def expected(folder):
    con = duckdb.connect()
    for name in ("fact_box_office_daily", "dim_film"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    daily = {d: g for d, g in con.execute(PREFERRED_DAILY).fetchall()}
    out = {}
    for day, gross in daily.items():
        if not is_holiday(day):
            continue
        around = [daily[o] for k in (-28, -21, -14, -7, 7, 14, 21, 28)
                  if (o := day + dt.timedelta(days=k)) in daily and not is_holiday(o)]
        base = sum(around) / len(around) if around else None
        out[day] = (gross, None if base is None else round(base, 6), len(around),
                    None if not base else round(gross / base, 6))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_holiday_uplift_matches_direct_computation(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = {r["date"]: (r["gross"], None if r["baseline"] is None else round(r["baseline"], 6), r["baseline_days"],
                       None if r["uplift"] is None else round(r["uplift"], 6))
           for r in Q.holiday_uplift(spark, folder).collect()}
    want = expected(folder)
    assert got == want
    if folder_name == "sf0.01":
        assert want, "some holidays should carry facts"
