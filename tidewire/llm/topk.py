"""Exact search for the vectors with the largest inner products.

One more coordinate brings all vectors to the same length without changing
any product with a query, so the largest product belongs to the least
distance.  Distances obey the triangle inequality: a vector at distance r
from a pivot is at least ``|d - r|`` from a query at distance d from it.

Every vector is filed under its nearest pivot, in rings of growing distance.
A query first searches the rings that may hold the nearest vectors.  The score
it reaches there bounds the distance for the rest: only rings within it are
searched, and in each only the part that the bound allows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.words import drawn, mix
from tidewire.session import checkpoint_dir

#: The directory of rings has at most PIVOTS * RINGS rows, whatever the data.
PIVOTS, RINGS = 64, 16
#: Allowance for rounding in distances, relative to the longest vector.
_SLACK = 1e-9


def _matrix(column, dims: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.list_(pa.float64()))
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class _Pivots:
    def __init__(self, vectors: np.ndarray, longest: float):
        self.at, self.longest = vectors, longest
        self.extra = np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))

    def distances(self, x: np.ndarray, query: bool) -> np.ndarray:
        """From each vector to each pivot.  A query's extra coordinate is zero."""
        own = (x**2).sum(axis=1)
        extra = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - own, 0))
        squares = (own + extra**2)[:, None] + self.longest - 2 * (x @ self.at.T + extra[:, None] * self.extra)
        return np.sqrt(np.maximum(squares, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort([ids[at], -scores[at]])][:k]


def dealt(blocks: DataFrame, asked: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with a ``chunk``: the queries of a block are dealt to chunks
    of about ``most``, and its vectors go to each of them."""
    chunks = F.broadcast(asked.groupBy("block").agg(F.ceil(F.count("*") / F.lit(most)).cast("int").alias("chunks")).checkpoint())
    vectors = blocks.join(chunks, "block").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    queries = asked.join(chunks, "block").withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    return vectors.drop("chunks"), queries.drop("chunks")


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", ring_rows: int = 4096, query_rows: int = 16384) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that is a query, the k
    other rows with the largest inner products, ties to the smaller id.

    Rows whose id or vector is null, and vectors with null or non-finite
    components, take no part.  Vectors shorter than the longest count as filled
    up with zeros.  Ids should be unique; rows with the query's id are never
    among its results.  A task compares about ``ring_rows`` vectors with about
    ``query_rows`` queries, however many there are.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks")).filter(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", fine))
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    n, longest, dims = rows.agg(F.count("*"), F.max(square), F.max(F.size("v"))).first()
    kinds = "query_id long, rank int, vec_id long, score double"
    if not n or not dims:
        return spark.createDataFrame([], kinds)
    n_pivots, n_rings = int(min(PIVOTS, n // ring_rows + 1)), int(min(RINGS, n // (ring_rows * PIVOTS) + 2))
    chosen = drawn(rows, n_pivots, "id").limit(n_pivots).select("v").toArrow()
    pivots = _Pivots(_matrix(chosen["v"], dims), longest)

    def file(batches):
        for b in batches:
            d = pivots.distances(_matrix(b.column(1), dims), query=False)
            near = d.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(near.astype(np.int32)), pa.array(d[np.arange(len(d)), near])], names=["id", "v", "asks", "pivot", "r"])

    filed = rows.mapInArrow(file, "id long, v array<double>, asks boolean, pivot int, r double").checkpoint()
    cuts = filed.groupBy("pivot").agg(F.percentile_approx("r", [i / n_rings for i in range(1, n_rings)], 1000).alias("cuts"))
    filed = filed.join(F.broadcast(cuts), "pivot").withColumn("ring", F.size(F.filter("cuts", lambda c: c < F.col("r")))).drop("cuts")
    # At most PIVOTS * RINGS rows.
    rings = filed.groupBy("pivot", "ring").agg(F.min("r").alias("low"), F.max("r").alias("high"), F.count("*").alias("n")).orderBy("pivot", "ring").toPandas()
    pivot, low, high, size = (rings[c].to_numpy() for c in ("pivot", "low", "high", "n"))
    parts = -(-size // ring_rows)
    first = np.cumsum(parts) - parts
    number = {(int(p), int(r)): i for i, (p, r) in enumerate(zip(pivot, rings["ring"]))}

    def deal(batches):
        """Rings with many rows are dealt to several blocks."""
        for b in batches:
            ring = np.array([number[key] for key in zip(b.column(3).to_pylist(), b.column(4).to_pylist())], np.int64)
            ids = b.column(0).to_numpy().view(np.uint64)
            block = first[ring] + (mix(ids) % parts[ring].astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(block), *b.columns[:3]], names=["block", "id", "v", "r"])

    blocks = filed.select("id", "v", "r", "pivot", "ring").mapInArrow(deal, "block long, id long, v array<double>, r double")

    def reach(batches, later: bool):
        """The blocks that each query still has to search."""
        for b in batches:
            x = _matrix(b.column(1), dims)
            d = pivots.distances(x, query=True)[:, pivot]
            least = np.maximum(np.maximum(d - high, low - d), 0)
            order = np.argsort(least, axis=1, kind="stable")
            enough = np.cumsum(size[order], axis=1) - size[order] <= k  # the query itself may be among them
            start = np.zeros(least.shape, bool)
            np.put_along_axis(start, order, enough, axis=1)
            bound = np.full(len(x), np.inf)
            if later:
                score = b.column(2).to_numpy(zero_copy_only=False).astype(float)
                bound = np.where(np.isnan(score), np.inf, np.sqrt(np.maximum((x**2).sum(axis=1) + longest - 2 * score, 0)) + _SLACK * (1 + longest))
            q, ring = np.nonzero(~start & (least <= bound[:, None]) if later else start)
            times = parts[ring]
            q, ring = np.repeat(q, times), np.repeat(ring, times)
            block = first[ring] + np.arange(len(ring)) - np.repeat(np.cumsum(times) - times, times)
            for i in range(0, len(q), 4096):
                at = pa.array(q[i : i + 4096])
                yield pa.RecordBatch.from_arrays([pa.array(block[i : i + 4096]), b.column(0).take(at), b.column(1).take(at), pa.array(d[q, ring][i : i + 4096]), pa.array(bound[q[i : i + 4096]])], names=["block", "id", "v", "d", "bound"])

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        query, found, score = [], [], []
        if block.num_rows and asked.num_rows:
            block = block.sort_by("r")
            x, r, ids = _matrix(block["v"], dims), block["r"].to_numpy(), block["id"].to_numpy()
            d, bound, names = asked["d"].to_numpy(), asked["bound"].to_numpy(), asked["id"].to_numpy()
            begin, end = np.searchsorted(r, d - bound, side="left"), np.searchsorted(r, d + bound, side="right")
            q = _matrix(asked["v"], dims)
            for i in np.flatnonzero(end > begin):
                s, own = x[begin[i] : end[i]] @ q[i], ids[begin[i] : end[i]]
                others = own != names[i]
                s, own = s[others], own[others]
                at = _best(s, own, k)
                query.append(np.full(len(at), names[i]))
                found.append(own[at])
                score.append(s[at])
        join = lambda parts, kind: pa.array(np.concatenate([np.zeros(0, kind), *parts]))
        return pa.table({"query_id": join(query, np.int64), "vec_id": join(found, np.int64), "score": join(score, float)})

    def searched(asked: DataFrame) -> DataFrame:
        held, asked = dealt(blocks, asked, query_rows)
        return held.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInArrow(search, "query_id long, vec_id long, score double")

    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).alias("rank")
    best = lambda found: found.select("query_id", ranked, "vec_id", "score").filter(F.col("rank") <= k)
    queries = filed.filter("asks").select("id", "v")
    asked = "block long, id long, v array<double>, d double, bound double"
    near = best(searched(queries.mapInArrow(lambda b: reach(b, False), asked))).checkpoint()
    reached = near.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    rest = searched(queries.join(reached, "id", "left").mapInArrow(lambda b: reach(b, True), asked))
    return best(near.select("query_id", "vec_id", "score").unionByName(rest))
