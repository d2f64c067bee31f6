"""Calendar expressions: Italian month names, holidays, Easter, cinema weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Italian month names, January to December, as they appear in URLs and in the
# calendar dimension.
MONTHS_IT = (
    "gennaio", "febbraio", "marzo", "aprile", "maggio", "giugno",
    "luglio", "agosto", "settembre", "ottobre", "novembre", "dicembre",
)

# Fixed Italian public holidays as (month, day, name).
FIXED_HOLIDAYS = (
    (1, 1, "Capodanno"),
    (1, 6, "Epifania"),
    (4, 25, "Festa della Liberazione"),
    (5, 1, "Festa dei Lavoratori"),
    (6, 2, "Festa della Repubblica"),
    (8, 15, "Ferragosto"),
    (11, 1, "Ognissanti"),
    (12, 8, "Immacolata Concezione"),
    (12, 25, "Natale"),
    (12, 26, "Santo Stefano"),
)
EASTER_NAME = "Pasqua"
EASTER_MONDAY_NAME = "Pasquetta"

OPEN_END = "9999-12-31"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name_it(month: Column) -> Column:
    """Lower-case Italian name of a month number (1 to 12)."""
    names = F.array(*[F.lit(m) for m in MONTHS_IT])
    return F.get(names, month - 1)


def month_number_it(text: Column) -> Column:
    """Number of the first Italian month name found in the text, any case, else null."""
    pattern = "(" + "|".join(MONTHS_IT) + ")"
    found = F.lower(F.regexp_extract(F.lower(text), pattern, 1))
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS_IT)
                            for x in (F.lit(m), F.lit(i + 1))])
    return F.when(found != "", F.try_element_at(lookup, found))


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian algorithm)."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    el = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * el) / 451).cast("int")
    n = h + el - 7 * m + 114
    month = F.floor(n / 31).cast("int")
    day = F.pmod(n, F.lit(31)) + 1
    return F.make_date(y, month, day)


def holiday_name(d) -> Column:
    """Italian public holiday name of a date, null on ordinary days.

    A fixed holiday wins over Easter or Easter Monday falling on the same day.
    """
    d = _col(d)
    md = F.month(d) * 100 + F.dayofmonth(d)
    fixed = F.create_map(*[x for (m, dd, name) in FIXED_HOLIDAYS
                           for x in (F.lit(m * 100 + dd), F.lit(name))])
    easter = easter_sunday(F.year(d))
    return F.coalesce(
        F.try_element_at(fixed, md),
        F.when(d == easter, F.lit(EASTER_NAME)),
        F.when(d == F.date_add(easter, 1), F.lit(EASTER_MONDAY_NAME)),
    )


def iso_weekday(d) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(_col(d)) + 1


def week_start_thursday(d) -> Column:
    """The Thursday on or before the date: cinema weeks run Thursday to Wednesday."""
    d = _col(d)
    return F.date_sub(d, F.pmod(F.weekday(d) - 3, F.lit(7)))


def cinema_week(d) -> Column:
    """ISO week number of the week's opening Thursday."""
    return F.weekofyear(week_start_thursday(d))


def next_sunday(d) -> Column:
    """The first Sunday after the date (a Sunday maps to the following one)."""
    return F.next_day(_col(d), "Sun")


def season_it(month: Column) -> Column:
    """Meteorological season name in Italian."""
    return (F.when(month.isin(12, 1, 2), "inverno")
            .when(month.isin(3, 4, 5), "primavera")
            .when(month.isin(6, 7, 8), "estate")
            .otherwise("autunno"))


def date_from_key(key) -> Column:
    """``yyyymmdd`` integer key to a date; impossible keys give null."""
    k = _col(key)
    return F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd")


def key_from_date(d) -> Column:
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
