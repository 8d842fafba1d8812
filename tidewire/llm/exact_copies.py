"""Exact copies of texts across deliveries, white space aside.

Documents come in deliveries, each of which stays as it is once it has arrived.
Copies within a delivery are grouped by digest.  Each delivery's digests also go
into static filters, one for each range of keys, which say of nearly every new
digest that the delivery doesn't have it.  Only for the others are the earlier
deliveries' groups looked up and the texts compared byte by byte.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.fuse_filter import FuseFilter, fuse_filter
from tidewire.llm.sieve import Sieve, sieve_of
from tidewire.llm.words import IS_GAP, bytes_of, in_pieces
from tidewire.session import checkpoint_dir

#: Digests that share a filter's shard, over all deliveries.
_SHARD = 500_000


def squeezed(column) -> tuple[pa.Array, np.ndarray]:
    """Texts without white space, and the code points of the texts as they were;
    null counts as empty."""
    data, offsets = bytes_of(column)
    stay = ~IS_GAP[data]
    sums = np.concatenate([[0], np.cumsum(stay)])
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    own = [None, pa.py_buffer(sums[offsets].astype(np.int64).tobytes()), pa.py_buffer(data[stay].tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, own), np.diff(begins[offsets])


def digests(texts: DataFrame, among: Sieve | None = None) -> DataFrame:
    """(id, delivery, chars, digest, key) from (text, id, delivery), key being the
    digest's first eight bytes.  If a sieve is
    given, (delivery, digest, text) of those whose digest it holds, the text
    without white space."""
    sieve = texts.sparkSession.sparkContext.broadcast(among)

    def work(batches):
        for batch in in_pieces(batches, 0):
            text, chars = squeezed(batch.column(0))
            found = [hashlib.sha256(t.as_buffer()).digest() for t in text]
            keys = np.frombuffer(b"".join(d[:8] for d in found), np.int64)
            delivery = batch.column(2)
            if not sieve.value:
                yield pa.RecordBatch.from_arrays([batch.column(1), delivery, pa.array(chars), pa.array(found, pa.binary()), pa.array(keys)], names=["id", "delivery", "chars", "digest", "key"])
                continue
            at = pa.array(np.flatnonzero(sieve.value.holds(keys)))
            yield pa.RecordBatch.from_arrays([delivery.take(at), pa.array(found, pa.binary()).take(at), text.take(at).cast(pa.string())], names=["delivery", "digest", "text"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(work, "delivery long, digest binary, text string" if among else f"id {kind}, delivery long, chars long, digest binary, key long")


def _build(table: pa.Table) -> pa.Table:
    made = fuse_filter(table["key"].to_numpy().view(np.uint64))
    return pa.table({"shard": table["shard"][:1], "delivery": table["delivery"][:1], "seed": [made.seed], "segment": [made.segment], "marks": [made.marks.tobytes()]})


def _screen(found: pa.Table, filters: pa.Table) -> pa.Table:
    """Keys that an earlier delivery's filter knows."""
    keys, delivery = found["key"].to_numpy(), found["delivery"].to_numpy()
    known = np.zeros(len(keys), bool)
    for f in filters.to_pylist():
        later = np.flatnonzero((delivery > f["delivery"]) & ~known)
        known[later] = FuseFilter(f["seed"], f["segment"], np.frombuffer(f["marks"], np.uint8)).holds(keys[later].view(np.uint64))
    return pa.table({"key": np.unique(keys[known])})


def known_earlier(groups: DataFrame) -> DataFrame:
    """(key) of every group that an earlier delivery seems to have too.

    groups: (delivery, key), no pair twice."""
    shards = groups.count() // _SHARD + 1
    keys = groups.select("delivery", "key", F.pmod("key", F.lit(shards)).alias("shard"))
    filters = keys.groupBy("shard", "delivery").applyInArrow(_build, "shard long, delivery long, seed long, segment long, marks binary")
    return keys.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_screen, "key long")


def same_bytes(texts: DataFrame) -> DataFrame:
    """(digest, delivery, home) from (digest, delivery, text): home is the first
    delivery that has the same text, not just the same digest."""
    one = texts.groupBy("digest", "delivery").agg(F.min("text").alias("text"))
    homes = one.groupBy("digest", "text").agg(F.min("delivery").alias("home"), F.collect_list("delivery").alias("deliveries"))
    return homes.select("digest", F.explode("deliveries").alias("delivery"), "home")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", delivery: Column | None = None) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are copies if they are the same without blanks, tabs, line feeds,
    vertical tabs, form feeds and carriage returns.  Of each group, the row with
    the longest original text stays, then the one with the least id; null ids
    come last.  Exactly one row of a group is kept, also if rows repeat.  Null
    texts are copies of empty ones.

    delivery: the number of each row's delivery, a whole number that the row's
    own columns give; without it, rows are dealt to four by their ids.
    """
    checkpoint_dir(docs.sparkSession)
    doc_id = F.col(f"`{id_col}`")
    delivery = F.pmod(F.xxhash64(doc_id), F.lit(4)) if delivery is None else delivery
    texts = docs.select(F.col(f"`{text_col}`").alias("text"), doc_id.alias("id"), delivery.cast("long").alias("delivery"))
    rows = digests(texts).withColumn("row", F.monotonically_increasing_id()).checkpoint()

    first = F.min(F.struct(-F.col("chars"), F.isnull("id"), "id", "row"))
    groups = rows.groupBy("digest", "delivery", "key").agg(F.count("*").alias("n"), first.alias("first")).checkpoint()
    positive = groups.join(known_earlier(groups).distinct(), "key", "left_semi")
    buckets = positive.groupBy("digest", "key").agg(F.count("*").alias("deliveries")).filter("deliveries > 1").checkpoint()
    homes = same_bytes(digests(texts, sieve_of(buckets.select(F.col("key").alias("h"))))).join(buckets, "digest", "left_semi")

    at_home = groups.join(homes, ["digest", "delivery"], "left").select("digest", "delivery", F.coalesce("home", "delivery").alias("home"), "n", "first").checkpoint()
    whole = at_home.groupBy("digest", "home").agg(F.sum("n").alias("group_size"), F.min("first").alias("first"))
    found = at_home.select("digest", "delivery", "home").join(whole, ["digest", "home"]).select("digest", "delivery", "group_size", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"))
    return rows.join(found, ["digest", "delivery"]).select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
