"""Near-duplicate texts by SimHash fingerprints and a Gray-order index.

A fingerprint has 64 bits; bit i is set if it is set in over half the hashes
of the text's word shingles.  Texts whose fingerprints differ in at most
``max_distance`` bits are linked, and linked texts form one group, also
through others.

Two fingerprints that differ in d bits agree in one of d + 1 blocks of bits
at least.  Fingerprints that share a block form a family; a family that is
too large is dealt out again by blocks of its other bits.  Within a family,
fingerprints are sorted by Gray rank, in which neighbours differ in few bits,
and indexed as a tree.  Each node holds the bits that all below it share.  Two
groups are compared by those bits before any of their members: differences
add up on the way down, and as soon as they exceed the distance, the whole
pair of groups is left out.  Groups that are already known to be connected
are left out too, so a family gives at most one link for each member and never
its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.components import connected_components
from tidewire.llm.words import one_array
from tidewire.session import checkpoint_dir

_ALL = np.uint64(2**64 - 1)
#: Children of a node of the index.
_FANOUT = 8
#: Pairs of nodes that are compared at a time.
_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of one text over shingles of words, as an unsigned number."""
    words = text.lower().split()  # lower-cases A-Z only
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = xxhash.xxh64_digest(line, 42)
    else:
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-shingle]]).tolist()
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(line[i:j], 42) for i, j in zip(starts, (ends[shingle - 1 :] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint as a signed long) of every text; null counts as empty."""

    def work(batches):
        for batch in batches:
            texts = one_array(batch.column(1)).cast(pa.large_binary()).to_pylist()
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(work, "id long, fp long")


def gray_rank(f: np.ndarray) -> np.ndarray:
    """The place of each number in Gray order."""
    for s in (1, 2, 4, 8, 16, 32):
        f = f ^ (f >> np.uint64(s))
    return f


class _Level:
    """Nodes of one level: the bits that all below share, which bits those
    are, where the node's children begin, and how they are connected."""

    def __init__(self, value, shared, child, family):
        self.value, self.shared, self.child, self.family = value, shared, child, family


def _levels(f: np.ndarray, family: np.ndarray) -> list[_Level]:
    """The index over fingerprints in Gray order, leaves first; the top has one
    node for each family."""
    levels = [_Level(f, np.full(len(f), _ALL), np.arange(len(f) + 1), family)]
    while True:
        low = levels[-1]
        begins = np.flatnonzero(np.append(True, low.family[1:] != low.family[:-1]))
        sizes = np.diff(np.append(begins, len(low.family)))
        if sizes.max() == 1:
            return levels
        place = np.arange(len(low.family)) - np.repeat(begins, sizes)
        child = np.flatnonzero(place % _FANOUT == 0)
        ones = np.bitwise_and.reduceat(low.value, child)
        zeros = np.bitwise_or.reduceat(low.value | ~low.shared, child)
        shared = (ones | ~zeros) & np.bitwise_and.reduceat(low.shared, child)
        levels.append(_Level(ones & shared, shared, np.append(child, len(low.family)), low.family[child]))


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (the least member's place) after adding links."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            further = label[label]
            if (further == label).all():
                break
            label = further


def linked_groups(f: np.ndarray, family: np.ndarray, max_distance: int) -> np.ndarray:
    """For fingerprints sorted by family and Gray rank, the place of the least
    member of each one's group; links hold within families only."""
    label = np.arange(len(f))
    if len(f) < 2:
        return label
    levels = _levels(f, family)
    first = [np.arange(len(f))]
    last = [np.arange(len(f))]
    for level in levels[1:]:
        first.append(first[-1][level.child[:-1]])
        last.append(last[-1][level.child[1:] - 1])
    top = len(levels) - 1
    roots = np.arange(len(levels[top].value))
    waiting = [(top, roots, roots)]
    while waiting:
        depth, i, j = waiting.pop()
        if len(i) > _AT_ONCE:  # the nearest groups first: they connect most
            waiting += [(depth, i[k : k + _AT_ONCE], j[k : k + _AT_ONCE]) for k in range(0, len(i), _AT_ONCE)][::-1]
            continue
        level = levels[depth]
        low = np.minimum.reduceat(label, first[depth])
        whole = low == np.maximum.reduceat(label, first[depth])
        apart = ~(whole[i] & whole[j] & (low[i] == low[j]))
        i, j = i[apart], j[apart]
        both = level.shared[i] & level.shared[j]
        differ = np.bitwise_count((level.value[i] ^ level.value[j]) & both)
        near = differ <= max_distance
        sure = (differ + np.bitwise_count(~both) <= max_distance)[near]
        i, j = i[near], j[near]
        if sure.any():  # all members are close enough, whatever their other bits
            nodes = np.unique(np.concatenate([i[sure], j[sure]]))
            sizes = last[depth][nodes] - first[depth][nodes] + 1
            heads = np.repeat(first[depth][nodes], sizes)
            members = heads + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            label = _join(label, np.concatenate([members, first[depth][i[sure]]]), np.concatenate([heads, first[depth][j[sure]]]))
        i, j = i[~sure], j[~sure]
        if not len(i):
            continue
        wide = np.diff(level.child)
        pairs = wide[i] * wide[j]
        k = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        across = np.repeat(wide[j], pairs)
        x, y = np.repeat(level.child[i], pairs) + k // across, np.repeat(level.child[j], pairs) + k % across
        once = x <= y if depth > 1 else x < y
        x, y = x[once], y[once]
        order = np.argsort(y - x, kind="stable")
        waiting.append((depth - 1, x[order], y[order]))
    return label


def _blocks(bits: list[int], parts: int) -> list[int]:
    """Masks that deal the given bits to so many blocks, as signed numbers."""
    masks = [sum(1 << b for b in bits[k::parts]) for k in range(parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _dealt(rows: DataFrame, max_distance: int, large: int) -> DataFrame:
    """(mask, bits, fp, id): every fingerprint in each family it belongs to, a
    family being those with the same bits under a mask.

    Families of over ``large`` members are dealt out again: two members that
    are close also agree in one of as many blocks of their other bits.
    """
    masks = _blocks(list(range(64)), max_distance + 1)
    finer = {m: _blocks([b for b in range(64) if not m >> b & 1], max_distance + 1) for m in masks}
    under = F.col("fp").bitwiseAND(F.col("mask")).alias("bits")
    lists = lambda values: F.array(*[F.lit(v) for v in values])
    once = rows.withColumn("mask", F.explode(lists(masks))).select("mask", under, "fp", "id")
    sizes = once.groupBy("mask", "bits").agg((F.count("*") > large).alias("wide")).filter("wide")
    held = once.join(sizes, ["mask", "bits"], "left")
    more = F.coalesce(*[F.when(F.col("mask") == m, lists(x)) for m, x in finer.items()])
    again = held.filter("wide").withColumn("mask", F.explode(F.transform(more, lambda x: x.bitwiseOR(F.col("mask")))))
    return held.filter("wide is null").select("mask", "bits", "fp", "id").unionByName(again.select("mask", under, "fp", "id"))


def _links(max_distance: int):
    def work(table: pa.Table) -> pa.Table:
        f = table["fp"].to_numpy().view(np.uint64)
        _, family = np.unique(table["key"].to_numpy(), return_inverse=True)
        ids = table["id"].to_numpy()
        order = np.lexsort([gray_rank(f), family])
        f, family, ids = f[order], family[order], ids[order]
        label = linked_groups(f, family, max_distance)
        linked = label != np.arange(len(label))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return work


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_distance: int = 4, large: int = 20_000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least id
    reachable by links, the text's own included.  Texts without words have
    fingerprint zero and are linked like any others.  Rows whose id is null
    come back with their fingerprint and no component.  Repeated rows come
    back as often as they came.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    one = prints.filter("id is not null").groupBy("fp").agg(F.min("id").alias("id"))
    families = _dealt(one, max_distance, large)
    # Several small families share a task's call; each family stays whole.
    key = F.xxhash64("mask", "bits")
    n = max(64, one.count() * (max_distance + 1) // 50_000)
    edges = families.select(F.pmod(key, F.lit(n)).alias("part"), key.alias("key"), "fp", "id").groupBy("part").applyInArrow(_links(max_distance), "a long, b long")
    groups = connected_components(edges).withColumnRenamed("node", "id")
    named = one.join(groups, "id", "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp", "left").select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
