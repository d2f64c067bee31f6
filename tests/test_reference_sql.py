"""Each query that has reference SQL returns the same multiset of rows as DuckDB."""

import collections
import datetime as dt
import glob
import math
import os

import pytest

from marquee.plans import queries as Q
from marquee.plans.sql import reference_sql

SQL = reference_sql()


def _norm(value):
    if value is None or type(value).__name__ in ("NAType", "NaTType"):
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return int(value) if value.is_integer() else round(value, 6)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):  # numpy scalars
        return _norm(value.item())
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if type(value).__name__ == "Timestamp":
        return value.to_pydatetime().isoformat()
    return value


def _rows(frame, columns):
    out = collections.Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def duckdb_result(folder, sql):
    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    """sf0.01, and the small copy with nulls and repeated rows and keys where it exists."""
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    got = getattr(Q, name)(spark, folder)
    columns = got.columns
    expected = duckdb_result(folder, SQL[name])
    assert list(expected.columns) == columns
    mine = _rows(got.toPandas(), columns)
    theirs = _rows(expected, columns)
    missing = theirs - mine
    extra = mine - theirs
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
