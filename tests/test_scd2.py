"""Type-2 distributor changes equal a request-by-request replay over the dimension."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from marquee.plans import queries as Q

OPEN_END = dt.date(9999, 12, 31)


def replay(folder):
    con = duckdb.connect()
    films = con.execute(f"SELECT film_key, film_id, distributor_key, valid_from, valid_to, is_current, tmdb_id, "
                        f"title_cineguru FROM read_parquet('{folder}/dim_film.parquet')").fetchall()
    requests = con.execute(f"SELECT DISTINCT film_key, new_distributor_key, change_date, requested_at "
                           f"FROM read_parquet('{folder}/distributor_changes.parquet')").fetchall()
    known = {r[0] for r in con.execute(f"SELECT distributor_key FROM read_parquet('{folder}/dim_distributor.parquet')"
                                       ).fetchall()}
    rows = [list(f) for f in films]
    by_key = {r[0]: r for r in rows}
    accepted = []
    for film_key, dist, change, requested in requests:
        row = by_key.get(film_key)
        if row is None or not row[5] or dist not in known or change <= row[3]:
            continue
        accepted.append((row[1], change, requested, dist))
    current = {r[1]: r for r in rows if r[5]}
    added = []
    for film_id, change, _, dist in sorted(accepted, key=lambda a: (a[0], a[1], a[2])):
        cur = current[film_id]
        cur[4] = change - dt.timedelta(days=1)
        cur[5] = False
        new = [None, film_id, dist, change, OPEN_END, True, cur[6], cur[7]]
        added.append(new)
        current[film_id] = new
    return rows, added, max(r[0] for r in rows)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_scd2_matches_replay(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} tables")
    old, added, max_key = replay(folder)
    got = [r.asDict() for r in Q.scd2_distributor_change(spark, folder).collect()]
    old_keys = {r[0] for r in old}
    got_old = {r["film_key"]: (r["film_id"], r["distributor_key"], r["valid_from"], r["valid_to"], r["is_current"],
                               r["tmdb_id"], r["title_cineguru"]) for r in got if r["film_key"] in old_keys}
    assert got_old == {r[0]: tuple(r[1:]) for r in old}
    new_rows = [r for r in got if r["film_key"] not in old_keys]
    assert len({r["film_key"] for r in new_rows}) == len(new_rows)
    assert all(r["film_key"] > max_key for r in new_rows)
    got_new = collections.Counter((r["film_id"], r["distributor_key"], r["valid_from"], r["valid_to"], r["is_current"],
                                   r["tmdb_id"], r["title_cineguru"]) for r in new_rows)
    assert got_new == collections.Counter(tuple(r[1:]) for r in added)
