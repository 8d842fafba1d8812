"""The tree of shared beginnings against a plain count of all prefixes."""

import hashlib
import random
from collections import defaultdict

from tidewire.llm.prefix_trie import ordered_turns, prefix_trie
from tidewire.llm.radix_tree import Node, insert, turn_nodes

ROWS = "conv_id long, turn int, role string, text string"


def plainly(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up(seed, n):
    """Made-up chats: few different turns, so that many begin alike."""
    rng = random.Random(seed)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("Hello", "", "é" * 40, "a\nb", "ok " * 50)]
    out = {c * 7 - 50: tuple(rng.choice(turns[: rng.choice([2, 15])]) for _ in range(rng.choice([0, 1, 2, 4, 8]))) for c in range(n)}
    out |= {10_000 + c: (turns[0], turns[1], turns[2]) for c in range(n)}  # a large group of equal ones
    out |= {90_000: turns[3:4] * 600 + turns[:1], 90_001: turns[3:4] * 600, 90_002: turns[3:4] * 599 + turns[1:2]}
    return {c: tuple(t) for c, t in out.items()}


def tree(spark, conversations):
    rows = [(c, [{"role": r, "text": t} for r, t in turns]) for c, turns in conversations.items()]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>")
    return sorted((tuple(r) for r in prefix_trie(df.repartition(5)).collect()), key=str)


def test_equals_a_plain_count(spark):
    for seed, n, parts in ((1, 150, 8), (2, 300, 23), (3, 4, 8)):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts == 8)
        try:
            conversations = made_up(seed, n)
            assert tree(spark, conversations) == plainly(conversations)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 8)
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_few_conversations(spark):
    assert tree(spark, {}) == []
    assert tree(spark, {5: ()}) == plainly({5: ()})


def test_turns_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 1, None, "y"), (1, 1, None, "y"), (None, 1, "a", "z"), (2, 1, "b", "2"), (2, 1, "b", "1")]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {1: [("a", ""), ("", "y"), ("", "y"), ("b", "x")], 2: [("b", "1"), ("b", "2")]}


def test_nodes_grow_from_lists_to_tables():
    root = Node(b"", [], 0, 0, 0)
    keys = [bytes([i]) + bytes(15) for i in range(256)] + [bytes([7]) + bytes(14) + b"x"]
    random.Random(1).shuffle(keys)
    for i, k in enumerate(keys):
        insert(root, k, [3], i)
    assert root.bytes is None and len(root.children()) == 256
    found = list(turn_nodes(root))
    assert len(found) == 258 and max(r[8] for r in found) == 257
