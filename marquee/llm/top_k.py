"""Exact search for the vectors with the largest inner product.

A Voronoi join: every vector belongs to the cell of its nearest pivot, and the
queries of neighbouring cells form groups of limited size. A few numbers per cell (its
radius and its smallest distances) bound from below what the k-th best score
of a group must be, and from above what a vector can reach in it. A vector is
sent only to groups where it may enter the result, and each group is solved
locally in blocks. No step gathers a whole cell, so one cell may hold most
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch

_EXACT = 1 << 53  # doubles hold every integer up to here


def _matrix(vectors, width: int = 0) -> np.ndarray:
    """Packed vectors as rows of doubles; shorter ones are filled up with zeros."""
    rows = [np.frombuffer(x, np.float64) for x in vectors]
    width = max([width, *map(len, rows)])
    if all(len(x) == width for x in rows):
        return np.array(rows, np.float64).reshape(len(rows), width)
    out = np.zeros((len(rows), width))
    for row, x in zip(out, rows):
        row[:len(x)] = x
    return out


def scaled_vectors(vectors: DataFrame, is_query: Column, vector: str = "embedding", id_col: str = "vec_id",
                   scale: int = 1024) -> DataFrame:
    """Id, packed vector with each component x as floor(scale * x), and the query mark.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            values = pc.fill_null(column.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = (bad[ends] == bad[ends - sizes]) & column.is_valid().to_numpy(zero_copy_only=False)
            scaled = np.floor(np.where(np.isfinite(values), values, 0) * scale)
            packed = [scaled[end - size:end].tobytes() for end, size in zip(ends[good], sizes[good])]
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays([kept.column("id"), pa.array(packed, pa.binary()), kept.column("is_query")],
                                             ["id", "vector", "is_query"])

    mark = F.coalesce(is_query, F.lit(False)).alias("is_query")
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), mark)
            .mapInArrow(convert, "id long, vector binary, is_query boolean"))


def _in_cells(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each point's cell (its nearest pivot) and its distance to the pivot."""
    norms = (pivots ** 2).sum(1)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = _matrix(frame["vector"], pivots.shape[1])
                cell = (norms - 2 * x[:, :pivots.shape[1]] @ pivots.T).argmin(1)
                near = np.zeros_like(x)
                near[:, :pivots.shape[1]] = pivots[cell]
                yield frame.assign(cell=cell, distance=np.sqrt(((x - near) ** 2).sum(1)))

    return points.mapInPandas(assign, "id long, vector binary, is_query boolean, cell int, distance double")


def _neighbours_in_a_row(pivots: np.ndarray) -> np.ndarray:
    """Order of the cells in which each is followed by the nearest one left."""
    left, order = set(range(len(pivots))), []
    while left:
        distance = ((pivots - pivots[order[-1] if order else 0]) ** 2).sum(1)
        order.append(min(left, key=lambda cell: (distance[cell], cell)))
        left.remove(order[-1])
    return np.array(order, np.int64)


def _least_distances(pivots: np.ndarray, groups: pd.DataFrame, near: pd.DataFrame, k: int) -> np.ndarray:
    """Distance from which a vector of each cell (column) can matter to the queries of each cell (row).

    With p and q the pivots of queries and vector, a and b the distances of query
    and vector to them, the score lies within |p| b + |q| a + a b of p . q.
    """
    product = pivots @ pivots.T
    norms = np.sqrt(np.diag(product))
    cells = near["cell"].to_numpy(np.int64)
    out = np.empty((len(groups), len(pivots)))
    for i, (cell, radius) in enumerate(zip(groups["cell"], groups["radius"])):
        slack = 1e-6 * (1 + np.abs(product[cell]) + norms * radius)
        centre, spread = product[cell] + norms * radius + slack, norms[cell] + radius
        sure = np.sort((2 * product[cell] - centre)[cells] - spread * near["distance"].to_numpy())
        kth = sure[-k - 1] if len(sure) > k else -np.inf  # one more, as a query may be among them
        out[i] = (kth - centre) / max(spread, 1e-9)
    return out


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of ``data`` for every query, itself excluded, smaller ids first on ties."""
    found = []
    if len(queries) and len(data):
        data = data.sort_values("id")
        a, b = _matrix(queries["vector"]), _matrix(data["vector"])
        width = max(a.shape[1], b.shape[1])
        a, b = _matrix(queries["vector"], width), _matrix(data["vector"], width)
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < _EXACT:
            scores = (a @ b.T).astype(np.int64)
        else:
            wide = np.vectorize(int, otypes=[object])
            limits = np.iinfo(np.int64)
            scores = np.clip(wide(a).dot(wide(b).T), limits.min, limits.max).astype(np.int64)
        ids = data["id"].to_numpy()
        for query, row in zip(queries["id"], scores):
            take = min(k + 1, len(row))
            among = np.flatnonzero(row >= np.partition(row, -take)[-take])
            among = among[ids[among] != query]
            among = among[np.argsort(-row[among], kind="stable")[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[among], "score": row[among]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, vector: str = "embedding", id_col: str = "vec_id",
          scale: int = 1024, cells: int = 64, group_size: int = 1024, block_size: int = 16384) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Queries are the rows where ``is_query`` holds; candidates are all rows but
    the query's own. Components count as floor(scale * x) and scores are exact
    integers. Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and a query has fewer rows if there are fewer candidates.
    See ``scaled_vectors`` for the vectors that take no part. Vectors of
    different length are compared as if filled up with zeros. Ids are unique.

    ``cells`` pivots are picked by a hash of the id; they affect speed alone.
    """
    scratch = Scratch(vectors.sparkSession, "top-k")
    points = scratch.save(scaled_vectors(vectors, is_query, vector, id_col, scale), "points")
    pivots = _matrix([bytes(r[0]) for r in
                      points.orderBy(F.xxhash64("id"), "id").limit(cells).select("vector").collect()])
    placed = scratch.save(_in_cells(points, pivots), "placed")
    scratch.release("points")

    by_distance = Window.partitionBy("cell").orderBy("distance", "id")
    near = (placed.withColumn("r", F.row_number().over(by_distance)).where(F.col("r") <= k + 1)
            .select("cell", "distance").toPandas())
    held = (placed.where("is_query").groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n"))
            .toPandas().set_index("cell").reindex(range(len(pivots)), fill_value=0))
    # The queries stand in a row, cell by cell, and every group_size of them form a group.
    n, order = held["n"].to_numpy(np.int64), _neighbours_in_a_row(pivots)
    first = np.zeros(len(n), np.int64)
    first[order] = np.cumsum(n[order]) - n[order]
    by_cell = _least_distances(pivots, held.reset_index(), near, k)
    least = np.full((-(-int(n.sum()) // group_size), len(n)), np.inf)
    for cell in np.flatnonzero(n):
        groups = slice(first[cell] // group_size, (first[cell] + n[cell] - 1) // group_size + 1)
        least[groups] = np.minimum(least[groups], by_cell[cell])
    blocks = max(1, -(-placed.count() // block_size))

    def group_queries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cell = frame["cell"].to_numpy()
            yield frame[["id", "vector"]].assign(group=(first[cell] + frame["id"].to_numpy() // 7919 % n[cell]) // group_size)

    def copy_to_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            needed = least[:, frame["cell"].to_numpy()] <= frame["distance"].to_numpy()
            for group in np.flatnonzero(needed.any(1)):
                yield frame.loc[needed[group], ["id", "vector"]].assign(group=group)

    schema = "id long, vector binary, group long"
    sought = (placed.where("is_query").mapInPandas(group_queries, schema)
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    data = (placed.mapInPandas(copy_to_groups, schema)
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")))
    found = (sought.groupBy("group", "block").cogroup(data.groupBy("group", "block"))
             .applyInPandas(lambda q, d: _best(q, d, k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
