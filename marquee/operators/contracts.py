"""Data contracts: typed casting and collect-all violation reports.

A contract is plain data: an id, declared fields (name, type, nullable,
constraints) and the fields that must be present. Casting works value by
value, so one bad number never leaves a whole column uncast; every failed
value is still reported from the original text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import text as T

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Field:
    name: str
    type: str                      # string, date, integer, float
    nullable: bool = True
    minimum: float | None = None
    maximum: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    pattern: str | None = None
    allowed: tuple | None = None


@dataclass(frozen=True)
class Contract:
    id: str
    fields: tuple
    required: tuple = field(default_factory=tuple)
    unique: tuple = field(default_factory=tuple)
    primary_key: tuple = field(default_factory=tuple)

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


RAW_CHART = Contract(
    id="box_office_raw_daily",
    fields=(
        Field("date", "date"),
        Field("rank", "integer", nullable=False, minimum=1, maximum=10),
        Field("title", "string"),
        Field("gross_eur", "integer", minimum=0),
        Field("admissions", "integer", minimum=0),
        Field("cinemas", "integer", minimum=0),
        Field("avg_per_cinema_eur", "integer", minimum=0),
        Field("total_gross_eur", "integer", minimum=0),
        Field("source", "string", allowed=("CINEGURU", "CINETEL")),
    ),
    required=("date", "rank", "title", "gross_eur"),
    primary_key=("date", "rank", "source"),
)

FILM_METADATA = Contract(
    id="film_metadata",
    fields=(
        Field("title_norm", "string", nullable=False),
        Field("tmdb_id", "integer"),
        Field("original_title", "string"),
        Field("release_date", "date"),
        Field("original_language", "string"),
        Field("popularity", "float", minimum=0),
        Field("vote_average", "float", minimum=0, maximum=10),
        Field("vote_count", "integer", minimum=0),
    ),
    required=("title_norm",),
    unique=("tmdb_id",),
    primary_key=("title_norm",),
)

MARKET_KPIS = Contract(
    id="market_analytics_kpis",
    fields=(
        Field("date", "date", nullable=False),
        Field("gross_total_eur", "integer", nullable=False, minimum=0),
        Field("admissions_total", "integer", nullable=False, minimum=0),
        Field("cinemas_total", "integer", nullable=False, minimum=0),
        Field("unique_titles", "integer", nullable=False, minimum=1),
        Field("avg_ticket_price_eur", "float", minimum=0),
        Field("avg_gross_per_cinema_eur", "float", minimum=0),
    ),
    required=("date", "gross_total_eur", "admissions_total", "cinemas_total", "unique_titles"),
    primary_key=("date",),
)

VIOLATION_COLUMNS = ("rule", "column", "file_name", "line_no", "value")


def _cast(f: Field, c: Column) -> Column:
    if f.type == "date":
        return T.iso_date(c)
    if f.type == "integer":
        return T.decimal_whole_number(c)
    if f.type == "float":
        d = T.strip_ws(c).try_cast("double")
        return F.when(~F.isnan(d), d)
    return c


def contract_cast(df: DataFrame, contract: Contract = RAW_CHART) -> DataFrame:
    """Cast declared columns that are present; keep every row and other column."""
    out = []
    for name, dtype in df.dtypes:
        try:
            f = contract.field(name)
        except KeyError:
            out.append(F.col(name))
            continue
        if dtype == "string" and f.type != "string":
            out.append(_cast(f, F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def _violation(rule: str, column: str, cond: Column, value: Column, row_cols) -> Column:
    file_name, line_no = row_cols
    return F.when(cond, F.struct(
        F.lit(rule).alias("rule"), F.lit(column).alias("column"),
        file_name.alias("file_name"), line_no.alias("line_no"),
        value.cast("string").alias("value")))


def _row_cols(df: DataFrame):
    fn = F.col("file_name") if "file_name" in df.columns else F.lit(None).cast("string")
    ln = F.col("line_no") if "line_no" in df.columns else F.lit(None).cast("long")
    return fn, ln


def _explode(df: DataFrame, checks) -> DataFrame:
    empty_schema = "rule string, column string, file_name string, line_no bigint, value string"
    if not checks:
        return df.sparkSession.createDataFrame([], empty_schema)
    arr = F.array_compact(F.array(*checks))
    return df.select(F.explode(arr).alias("v")).select("v.*")


def structure_checks(raw: DataFrame, contract: Contract = RAW_CHART) -> DataFrame:
    """Missing required columns, nulls in non-nullable ones, values that fail to cast.

    ``raw`` holds the original text; the cast is recomputed per value so that
    the reported value is the text as written.
    """
    spark = raw.sparkSession
    missing = [n for n in contract.required if n not in raw.columns]
    missing += [f.name for f in contract.fields
                if not f.nullable and f.name not in raw.columns and f.name not in missing]
    rows = _row_cols(raw)
    types = dict(raw.dtypes)
    checks = []
    for f in contract.fields:
        if f.name not in raw.columns:
            continue
        c = F.col(f.name)
        textual = types[f.name] == "string" and f.type != "string"
        casted = _cast(f, c) if textual else c
        if not f.nullable:
            checks.append(_violation("not_null", f.name, c.isNull(), c, rows))
        if textual:
            checks.append(_violation("coerce", f.name, c.isNotNull() & casted.isNull(), c, rows))
    found = _explode(raw, checks)
    if missing:
        miss = spark.createDataFrame(
            [("missing_column", m, None, None, None) for m in missing],
            "rule string, column string, file_name string, line_no bigint, value string")
        found = miss.unionByName(found)
    return found


def value_checks(cast: DataFrame, contract: Contract = RAW_CHART) -> DataFrame:
    """Range, length, pattern and allowed-value failures on cast values; nulls pass."""
    rows = _row_cols(cast)
    checks = []
    for f in contract.fields:
        if f.name not in cast.columns:
            continue
        c = F.col(f.name)
        if f.minimum is not None:
            checks.append(_violation("minimum", f.name, c < F.lit(f.minimum), c, rows))
        if f.maximum is not None:
            checks.append(_violation("maximum", f.name, c > F.lit(f.maximum), c, rows))
        if f.min_length is not None:
            checks.append(_violation("min_length", f.name, F.length(c) < f.min_length, c, rows))
        if f.max_length is not None:
            checks.append(_violation("max_length", f.name, F.length(c) > f.max_length, c, rows))
        if f.pattern is not None:
            checks.append(_violation("pattern", f.name, ~c.rlike("^(?:" + f.pattern + ")"), c, rows))
        if f.allowed is not None:
            checks.append(_violation("allowed_values", f.name, ~c.isin(*f.allowed), c, rows))
    return _explode(cast, checks)


def violation_report(raw: DataFrame, contract: Contract = RAW_CHART) -> DataFrame:
    """Every structure and value failure of a table, tagged with the contract id."""
    cast = contract_cast(raw, contract)
    both = structure_checks(raw, contract).unionByName(value_checks(cast, contract))
    return both.select(F.lit(contract.id).alias("contract_id"), *VIOLATION_COLUMNS)


class ContractViolation(Exception):
    pass


def enforce(report: DataFrame, mode: str = "fail", sample: int = 5) -> int:
    """Act on a violation report: raise in ``fail`` mode, log in ``warn`` mode.

    The report is computed once; a count and an example for each rule and
    column reach the driver.
    """
    if mode not in ("fail", "warn"):
        raise ValueError(f"unknown mode {mode!r}")
    kinds = (report.groupBy("contract_id", "rule", "column")
             .agg(F.count("*").alias("n"), F.first(F.struct("file_name", "line_no", "value")).alias("example"))
             .orderBy(F.desc("n"), "contract_id", "rule", "column").collect())
    n = sum(k["n"] for k in kinds)
    if n:
        examples = [{"rule": k["rule"], "column": k["column"], "rows": k["n"], **k["example"].asDict()} for k in kinds[:sample]]
        msg = f"contract {', '.join(sorted({k['contract_id'] for k in kinds}))} failed with {n} violation(s); e.g. {examples}"
        if mode == "fail":
            raise ContractViolation(msg)
        log.warning(msg)
    return n


def key_repeats(df: DataFrame, keys, out: str = "occurrences") -> DataFrame:
    """Keys (nulls equal to nulls) that occur more than once, with their count."""
    return df.groupBy(*keys).agg(F.count("*").alias(out)).where(F.col(out) > 1)


def unique_repeats(df: DataFrame, column: str, out: str = "occurrences") -> DataFrame:
    """Non-null values of a column declared unique that occur more than once."""
    return key_repeats(df.where(F.col(column).isNotNull()), [column], out)


def key_checks(df: DataFrame, contract: Contract) -> DataFrame:
    """Repeated values of columns declared unique, and repeated primary keys, as violations."""
    rows = [unique_repeats(df, c).select(F.lit("unique").alias("rule"), F.lit(c).alias("column"),
                                         F.col(c).cast("string").alias("value")) for c in contract.unique]
    if contract.primary_key:
        keys = list(contract.primary_key)
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
        rows.append(key_repeats(df, keys).select(F.lit("primary_key").alias("rule"), F.lit("|".join(keys)).alias("column"),
                                                 text.alias("value")))
    found = df.sparkSession.createDataFrame([], "rule string, column string, value string")
    for more in rows:
        found = found.unionByName(more)
    return found.select("rule", "column", F.lit(None).cast("string").alias("file_name"),
                        F.lit(None).cast("long").alias("line_no"), "value")
