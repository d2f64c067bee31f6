"""Catalog hits and detail merges equal a direct reading of the saved JSON with the json module."""

import collections
import datetime as dt
import json
import os
import re

import duckdb
import pytest

from marquee.plans import queries as Q


def _latest(rows):
    """rows: (key, fetched_at, text) -> {key: text of the latest fetch, ties to the greater text}."""
    best = {}
    for key, fetched_at, text in rows:
        rank = (fetched_at, text is not None, text or "")
        if key not in best or rank > best[key][0]:
            best[key] = (rank, text)
    return {k: v[1] for k, v in best.items()}


def _load(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def _iso(text):
    if isinstance(text, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return None


def _num(v, kind):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if kind is int:
        return v if isinstance(v, int) else None
    return round(float(v), 6)


def top_hits(folder):
    rows = duckdb.sql(f"SELECT query_title, fetched_at, response FROM read_parquet('{folder}/catalog_search.parquet')"
                      ).fetchall()
    out = {}
    for title, text in _latest(rows).items():
        doc = _load(text)
        results = doc.get("results") if isinstance(doc, dict) else None
        if not isinstance(results, list) or not results or not isinstance(results[0], dict):
            continue
        hit = results[0]
        genres = hit.get("genre_ids")
        out[title] = (
            re.sub(r"\s+", " ", title).strip().lower(), _num(hit.get("id"), int), hit.get("original_title"),
            _iso(hit.get("release_date")), hit.get("original_language"), _num(hit.get("popularity"), float),
            _num(hit.get("vote_average"), float), _num(hit.get("vote_count"), int),
            tuple(genres) if isinstance(genres, list) else ())
    return out


def details(folder):
    rows = duckdb.sql(f"SELECT tmdb_id, fetched_at, response FROM read_parquet('{folder}/catalog_details.parquet')"
                      ).fetchall()
    best = {}
    for key, fetched_at, text in rows:
        doc = _load(text)
        if isinstance(doc, dict) and (key not in best or fetched_at > best[key][0]):
            best[key] = (fetched_at, doc)
    return {k: v[1] for k, v in best.items()}


def _folder(data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    return folder


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_top_hits_match_json_reading(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    got = {}
    for r in Q.catalog_top_hit(spark, folder).collect():
        got[r["query_title"]] = (
            r["title_norm"], r["tmdb_id"], r["original_title"], r["release_date"], r["original_language"],
            None if r["popularity"] is None else round(r["popularity"], 6),
            None if r["vote_average"] is None else round(r["vote_average"], 6), r["vote_count"],
            tuple(r["genre_ids"] or ()))
    assert got == top_hits(folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_detail_merge_matches_json_reading(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    docs = details(folder)
    want = {}
    for title, hit in top_hits(folder).items():
        doc = docs.get(hit[1])
        if doc is None:
            want[title] = (hit[1], hit[2], hit[3], None, None, hit[8], False)
            continue
        crew = (doc.get("credits") or {}).get("crew") or []
        director = next((c.get("name") for c in crew if isinstance(c, dict) and c.get("job") == "Director"), None)
        runtime = _num(doc.get("runtime"), int)
        genres = tuple(g.get("id") for g in (doc.get("genres") or []) if isinstance(g, dict))
        want[title] = (hit[1], doc.get("original_title"), _iso(doc.get("release_date")),
                       runtime if runtime else None, director, genres, True)
    got = {r["query_title"]: (r["tmdb_id"], r["title_orig"], r["release_date"], r["runtime_min"], r["director"],
                              tuple(r["genre_ids"] or ()), r["has_detail"])
           for r in Q.catalog_detail_merge(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_genre_bridge_matches_json_reading(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    docs = details(folder)
    films = duckdb.sql(f"SELECT film_key, tmdb_id FROM read_parquet('{folder}/dim_film.parquet') "
                       "WHERE is_current AND tmdb_id IS NOT NULL").fetchall()
    genre_key = dict(duckdb.sql(f"SELECT tmdb_genre_id, genre_key FROM read_parquet('{folder}/dim_genre.parquet')"
                                ).fetchall())
    want = {}
    for film_key, tmdb_id in films:
        doc = docs.get(tmdb_id)
        if doc is None:
            continue
        ids = [g.get("id") for g in (doc.get("genres") or []) if isinstance(g, dict)]
        for pos, gid in enumerate(ids):
            if gid in genre_key:
                key = (film_key, genre_key[gid])
                want[key] = want.get(key, False) or pos == 0
    got = {(r["film_key"], r["genre_key"]): r["is_primary"] for r in Q.film_genre_bridge(spark, folder).collect()}
    assert got == want


def film_metadata(folder):
    """One row per title_norm: the hit of the chart title that sorts first by code point."""
    titles = sorted(r[0] for r in duckdb.sql(
        f"SELECT DISTINCT title FROM read_parquet('{folder}/chart_csv.parquet') WHERE title IS NOT NULL").fetchall())
    hits = top_hits(folder)
    out = {}
    for title in titles:
        hit = hits.get(title)
        if hit is not None and hit[0] not in out:
            out[hit[0]] = hit[1:8]
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_film_metadata_matches_json_reading(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    rows = Q.build_film_metadata(spark, folder).collect()
    got = {r["title_norm"]: (r["tmdb_id"], r["original_title"], r["release_date"], r["original_language"],
                             None if r["popularity"] is None else round(r["popularity"], 6),
                             None if r["vote_average"] is None else round(r["vote_average"], 6), r["vote_count"])
           for r in rows}
    assert len(rows) == len(got)
    assert got == film_metadata(folder)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_unique_check_counts_repeated_ids(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    counts = collections.Counter(v[0] for v in film_metadata(folder).values() if v[0] is not None)
    want = {k: n for k, n in counts.items() if n > 1}
    got = {r["tmdb_id"]: r["occurrences"] for r in Q.contract_unique_check(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_key_check_lists_shared_title_keys(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    by_key = collections.defaultdict(list)
    for hit in top_hits(folder).values():
        by_key[hit[0]].append(hit[1])
    want = {k: (len(ids), tuple(sorted({i for i in ids if i is not None}))) for k, ids in by_key.items()
            if len(ids) > 1}
    got = {r["title_norm"]: (r["occurrences"], tuple(r["tmdb_ids"] or ())) for r in
           Q.metadata_key_check(spark, folder).collect()}
    assert got == want


def _merged(hit, doc):
    """Values a detail merge writes: the detail document's when there is one, else the hit's."""
    if doc is None:
        return (hit[1], hit[2], None, None, hit[3])
    crew = (doc.get("credits") or {}).get("crew") or []
    director = next((c.get("name") for c in crew if isinstance(c, dict) and c.get("job") == "Director"), None)
    runtime = _num(doc.get("runtime"), int)
    return (hit[1], doc.get("original_title"), director, runtime if runtime else None, _iso(doc.get("release_date")))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_enrichment_matches_sequential_replay(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    hits, docs = top_hits(folder), details(folder)
    cols = ("film_key", "tmdb_id", "title_orig", "director", "runtime_min", "release_date", "is_current",
            "title_cineguru")
    films = duckdb.sql(f"SELECT {', '.join(cols)} FROM read_parquet('{folder}/dim_film.parquet')").fetchall()
    taken = {f[1] for f in films if f[6] and f[1] is not None}
    want = {f[0]: f[1:6] for f in films}
    enriched = 0
    for f in sorted((f for f in films if f[6] and f[1] is None), key=lambda f: f[0]):
        hit = hits.get(f[7])
        if hit is None or hit[1] is None or hit[1] in taken:
            continue
        taken.add(hit[1])
        want[f[0]] = _merged(hit, docs.get(hit[1]))
        enriched += 1
    rows = Q.enrich_film_dimension(spark, folder).collect()
    got = {r["film_key"]: tuple(r[c] for c in cols[1:6]) for r in rows}
    assert len(rows) == len(films)
    assert got == want
    assert enriched > 0 or folder_name == "odd"
