"""What conversations have in common from their beginning on.

Every turn gets an id of fixed width, so a conversation is one byte key.  Keys
are sorted into ranges, and each range builds an adaptive radix tree, whose nodes
at whole turns are the prefixes that occur.  Only prefixes of a range's first or
last key can occur in other ranges as well.  These few are put together
afterwards; everything below the others is already complete.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.radix_tree import Node, insert, mark_edge, turn_nodes
from tidewire.session import checkpoint_dir

_NODES = "node binary, parent binary, depth long, size long, edge int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


def ordered_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns), turns being structs of role and text, from (conv_id,
    turn, role, text).

    Turns come in order of ``turn``, null first, equal ones in order of role and
    text.  Null roles and texts are empty ones; rows without a conv_id belong to
    no conversation and are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return whole.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _grow(batches):
    """The nodes of one range of keys."""
    root, first, key = None, None, b""
    for batch in batches:
        for conv_id, key, sizes in zip(*[c.to_pylist() for c in batch.columns]):
            if root is None:
                root, first = Node(b"", [], 0, 0, conv_id), key
            insert(root, key, sizes, conv_id)
    if root is None:
        return
    mark_edge(root, first, 1)
    mark_edge(root, key, 2)
    names = [x.split(" ") for x in _NODES.split(", ")]
    schema = pa.schema([(n, {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}[kind]) for n, kind in names])
    part, found = TaskContext.get().partitionId(), turn_nodes(root)
    while rows := list(islice(found, 10_000)):
        columns = list(map(list, zip(*rows)))
        columns[4] = [part << 2 | edge if edge else None for edge in columns[4]]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _merged(edges: DataFrame) -> DataFrame:
    """Nodes that several ranges may share, with complete sums.

    Each range adds two paths from the root.  A node counts on one of its paths;
    sums from the end of every path upwards then add up to whole subtrees."""
    first, last = F.col("edge").bitwiseAND(1) > 0, F.col("edge").bitwiseAND(2) > 0
    path = F.shiftright("edge", 2) * 2
    paths = edges.select("node", "depth", F.explode(F.array_compact(F.array(F.when(first, path), F.when(last, path + 1)))).alias("path"))
    whole = edges.groupBy("node").agg(*[F.first(c).alias(c) for c in ("parent", "depth", "size")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    more = whole.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    whole = whole.join(more, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    own = whole.select("node", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).alias("leaves"), (F.col("saved") + (F.col("n_convs") - 1) * F.col("size")).alias("kept"))
    counted = paths.groupBy("node").agg(F.min("path").alias("owner"))
    upwards = Window.partitionBy("path").orderBy(F.desc("depth"))
    on_path = paths.join(own.join(counted, "node"), "node")
    sums = on_path.select("node", *[F.sum(F.when(F.col("path") == F.col("owner"), F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaves", "kept")])
    totals = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("kept").alias("saved"))
    return whole.drop("n_leaves", "saved", "more", "size").join(totals, "node")


def _digests(batches):
    """SHA-256 of each node's lists in a row; a node's lists come one after another."""
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())], names=["node", "ends_sha256"])

    for batch in batches:
        done = []
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if now != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        yield row()
    done = [(node, digest.hexdigest())] if digest else []
    yield row()


def _ends(keys: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of the conversations that end at
    each node, in order.  Ids are listed by ranges first, so that a task that
    digests very many equal conversations reads few rows."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    lists = keys.groupBy(F.unhex(F.md5("key")).alias("node"), F.shiftright("conv_id", 13).alias("range")).agg(ids.alias("ids"))
    return lists.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations.

    conversations: (conv_id, turns), each id once, turns being structs of role
    and text.  A node stands for the first ``depth`` turns that its members
    share; the root, depth 0, has all conversations, also those without turns.

    conv_id: the least member; parent_conv_id: that of the node one turn shorter;
    n_convs: members; n_children: nodes one turn longer; n_leaves: nodes without
    children in the subtree, itself included; saved_bytes: what storing each turn
    of the subtree once saves, in bytes of text; ends_sha256: digest of the ids,
    joined by commas, of the members that have no further turn.  No
    conversations give no rows.
    """
    checkpoint_dir(conversations.sparkSession)
    said = lambda t: F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary"))
    keys = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform("turns", said), "")).alias("key"), F.transform("turns", lambda t: F.octet_length(t["text"])).alias("sizes"))
    keys = keys.checkpoint()
    nodes = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_grow, _NODES).checkpoint()
    shared = _merged(nodes.filter("edge is not null")).checkpoint()

    columns = ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    every = nodes.filter("edge is null").select(*columns).unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    every = every.join(above, "parent", "left").join(_ends(keys), "node", "left")
    return every.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
