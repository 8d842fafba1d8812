"""Top inner products against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from tidewire.llm.topk import dealt, top_products

VECTORS = "vec_id long, embedding array<double>, label int"


def brute(rows, k, every):
    good = [(i, v) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    wide = max((len(v) for _, v in good), default=0)
    at = {i: np.array(v + [0.0] * (wide - len(v))) for i, v in good}
    out = set()
    for q in at:
        if q % every == 0:
            found = sorted((-float(at[q] @ at[i]), i) for i in at if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(found)}
    return out


def test_equals_full_comparison(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 60, (8, 12))
    rows = [(i, np.floor(centres[i % 8] + rng.normal(0, 20, 12)).tolist(), 0) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 0) for i in range(300)]  # many equal vectors
    rows += [(2000, None, 0), (2010, [1.0, None], 0), (2020, [float("nan")] * 12, 0), (2030, [float("inf")] * 12, 0), (2040, [], 0), (2050, [900.0, 1.0], 0), (None, rows[0][1], 0)]
    df = spark.createDataFrame(rows, VECTORS)
    got = {tuple(r) for r in top_products(df, F.col("vec_id") % 10 == 0, ring_rows=40).collect()}
    assert got == brute(rows, 5, 10)


def test_many_queries_of_a_block_are_dealt_out(spark):
    blocks = spark.range(20).selectExpr("id % 2 as block", "id")
    asked = spark.range(1000).selectExpr("0L as block", "id").union(spark.range(5).selectExpr("1L", "id"))
    vectors, queries = dealt(blocks, asked, 100)
    assert queries.groupBy("block", "chunk").count().agg(F.max("count")).first()[0] < 200
    met = vectors.withColumnRenamed("id", "vector").join(queries, ["block", "chunk"])
    assert met.count() == met.select("vector", "id", "block").distinct().count() == 10 * 1005
    rng = np.random.default_rng(2)
    rows = [(i, np.floor(rng.normal(0, 50, 6)).tolist(), 0) for i in range(300)]
    got = {tuple(r) for r in top_products(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0, ring_rows=50, query_rows=10).collect()}
    assert got == brute(rows, 5, 3)


def test_few_and_no_rows(spark):
    few = [(0, [1.0, 2.0], 0), (1, [0.0, 1.0], 0), (2, [5.0, -1.0], 0)]
    assert {tuple(r) for r in top_products(spark.createDataFrame(few, VECTORS), F.col("vec_id") == 0).collect()} == {(0, 1, 2, 3.0), (0, 2, 1, 2.0)}
    assert top_products(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0
