"""Published KPI rows are checked against their own totals."""

import datetime as dt
import os

import pytest

from marquee.operators import chart as CH
from marquee.plans import queries as Q

SCHEMA = ("date date, gross_total_eur bigint, admissions_total bigint, cinemas_total bigint, unique_titles bigint, "
          "avg_ticket_price_eur double, avg_gross_per_cinema_eur double")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_kpis_are_consistent(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    assert Q.kpi_consistency_check(spark, folder).count() == 0


def test_each_rule_is_flagged(spark):
    d = [dt.date(2026, 3, n) for n in range(1, 8)]
    rows = [
        (d[0], 1000000, 40000, 900, 3, 25.0, 1111.11),      # consistent
        (d[1], 1000000, 40000, 900, 3, 25.01, 1111.11),     # wrong ticket price
        (d[2], 1000000, 40000, 900, 3, 25.0, None),         # per-cinema ratio missing
        (d[3], 1000000, 0, 0, 3, None, None),               # zero divisors: both null is right
        (d[4], 1000000, 0, 900, 0, 1.0, 1111.11),           # price where none can be, no titles
        (d[5], -5, 1, 1, 1, -5.0, -5.0),                    # negative gross
        (d[6], 5, 2, 4, 1, 2.5, 1.25),                      # halves kept at cents
    ]
    got = sorted((r["date"], r["rule"]) for r in CH.kpi_consistency_check(spark.createDataFrame(rows, SCHEMA))
                 .collect())
    assert got == [(d[1], "avg_ticket_price_eur"), (d[2], "avg_gross_per_cinema_eur"),
                   (d[4], "avg_ticket_price_eur"), (d[4], "unique_titles"), (d[5], "gross_total_eur")]
