"""Ranked article lines of both formats, each with the values that a reader finds in it."""

import datetime as dt

import pytest

from marquee.operators import pages as P

# Invented lines: (line, rank, title, gross, admissions, cinemas, running total).
FORMAT_A = [
    ("1 – Il faro – 152.300 euro (20.100 spettatori) – 350 cinema/435 euro – tot. 1.152.300", 1, "Il faro", 152300, 20100, 350, 1152300),
    ("2 - La - notte - 9.000 EURO (1.000 Spettatori) - 12 CINEMA/750 - TOT. 9,000", 2, "La - notte", 9000, 1000, 12, 9000),
    ("10 – 1945 – 800 euro (90 spettatori) – 4 cinema/200 euro – tot. 10.800", 10, "1945", 800, 90, 4, 10800),
    ("3 – Senza pubblico – 5.000 euro – 40 cinema/125 euro – tot. 50.000", 3, "Senza pubblico", 5000, None, 40, 50000),
    ("4 – Senza sale – 5.000 euro (700 spettatori) – tot. 50.000", 4, "Senza sale", 5000, 700, None, 50000),
    ("5 – Due righe – 1 euro – tot. 2", 5, "Due righe", 1, None, None, 2),
    ("6 – Senza totale – 5.000 euro (700 spettatori) – 3 cinema/9 euro", None),
    ("7. Altro formato – €5.000 – 3 cinema/€9", None),
]
FORMAT_B = [
    ("1. Il faro – €152.300 – 350 cinema/€435 – Tot. €1.152.300", 1, "Il faro", 152300, None, 350, 1152300),
    ("2. Prima – parte – € 7.000 – 70 cinema/€100", 2, "Prima – parte", 7000, None, 70, None),
    ("3. Senza sale – €7.000", 3, "Senza sale", 7000, None, None, None),
    ("4. Solo totale – €7.000 – Tot. €8.000", 4, "Solo totale", 7000, None, None, 8000),
    ("5 – Altro formato – 10 euro – tot. 20", None),
]


@pytest.mark.parametrize("fmt, lines", [("A", FORMAT_A), ("B", FORMAT_B)])
def test_values_of_each_line(spark, fmt, lines):
    rows = [("u", dt.datetime(2024, 1, 1), "h", "Anna", [line for line, *_ in lines])]
    parsed = spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, page_hash string, author string, rank_lines array<string>")
    author = parsed.select(P.author_hash(parsed.author)).first()[0]
    found = {r.line_pos: tuple(r[c] for c in P.ENTRY_COLUMNS) for r in P.chart_entries(parsed, {author: fmt}).collect()}
    assert found == {i: tuple(values) for i, (_, *values) in enumerate(lines, 1) if len(values) > 1}
