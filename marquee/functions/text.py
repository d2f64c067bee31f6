"""Column expressions for chart text: numbers, dates and title keys.

All of them are native Catalyst expressions, so they stay inside whole-stage
code generation. Regexes use ``(?U)`` so that ``\\s`` also covers tabs and
no-break spaces the way the chart files write them. Where a set of characters
is enough, trimming and translating are several times faster than a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters of the regex class (?U)\s.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200b)))
               + "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c) -> Column:
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def italian_whole_number(c, strip_euro: bool = True) -> Column:
    """Italian-formatted amount text to a long, null when it is not a number.

    Surrounding white space goes, then one leading euro sign, then every
    ``.``, ``,`` and white space character; what remains must be an integer
    with an optional sign. ``'€ 1.582.721'`` gives 1582721 and ``'n.d.'`` null.
    Thousands and decimal marks are both deleted, so inputs must be whole euros.
    """
    s = strip_ws(c)
    if strip_euro:
        s = F.regexp_replace(s, "^€", "")
    s = F.translate(s, ".," + WHITE_SPACE, "")
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))


def decimal_whole_number(c) -> Column:
    """Plain decimal text with a whole value to a long, else null.

    ``'1.0'`` gives 1 and ``'400.0'`` 400, while ``'1.5'``, ``'1.234'`` (a
    fraction to this rule), ``'n.d.'`` and blanks give null.
    """
    return F.regexp_extract(strip_ws(c), r"^([+-]?[0-9]+)(?:\.0+)?$", 1).try_cast("long")


def iso_date(c) -> Column:
    """Text read strictly as ``yyyy-MM-dd``; impossible dates give null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(s, "yyyy-MM-dd"))


def day_month_year_to_iso(c) -> Column:
    """Rewrite ``d/m/yyyy`` or ``dd-mm-yyyy`` inside the text as ISO text.

    The first day, month and four-digit year split by ``/`` or ``-`` become
    ``yyyy-MM-dd`` with zero padding and no calendar check. Other text passes
    through trimmed; blank or null gives null.
    """
    s = blank_to_null(c)
    pat = r"([0-9]{1,2})[/-]([0-9]{1,2})[/-]([0-9]{4})"
    found = s.rlike(pat)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(s, pat, 3),
        F.lpad(F.regexp_extract(s, pat, 2), 2, "0"),
        F.lpad(F.regexp_extract(s, pat, 1), 2, "0"),
    )
    return F.when(found, iso).otherwise(s)


def title_norm(c) -> Column:
    """Join key between chart titles and catalog metadata.

    Runs of white space become one space, the ends are trimmed, and the text is
    lower-cased. Accents and punctuation stay. Null stays null.
    """
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


# Characters removed from titles before matching prose paragraphs to chart
# entries: en dash, hyphen, em dash, colon, semicolon, full stop, comma,
# exclamation mark, question mark.
MATCH_KEY_DROP = "–-—:;.,!?"


def title_match_key(c) -> Column:
    """Punctuation-free key for prose matching; null gives the empty string."""
    stripped = F.translate(title_norm(c), MATCH_KEY_DROP, "")
    key = F.trim(F.regexp_replace(stripped, r"(?U)\s+", " "))
    return F.coalesce(key, F.lit(""))


def floor_ratio(num, den) -> Column:
    """``floor(num / den)`` for longs, null when either side is null or zero."""
    n, d = _col(num), _col(den)
    ok = (n != 0) & (d != 0)
    return F.when(ok, F.floor(F.try_divide(n, d)).cast("long"))


def cents_ratio(num, den) -> Column:
    """``num / den`` in double rounded to cents with ties to even.

    Null when the divisor is zero or null; 0.0 when the numerator is zero.
    ``rint`` rounds the scaled double half to even, so 203/200 gives 1.01 and
    1/8 gives 0.12, as the published KPI tables do.
    """
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.when(_col(den) != 0, F.rint(q * 100.0) / 100.0)
