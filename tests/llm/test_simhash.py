"""SimHash groups against fingerprints and links computed one by one."""

import random

import numpy as np
import xxhash

from tests.llm.made_up import documents, frame
from tidewire.llm.components import connected_components
from tidewire.llm.simhash import gray_rank, linked_groups, near_duplicate_groups


def plain_fingerprint(text, k):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + k]) for i in range(max(1, len(w) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, ids, distance):
    label = list(range(len(prints)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)), key=lambda x: ids[x])
                label[b] = a
    return [ids[find(i)] for i in range(len(prints))]


def test_groups_equal_brute_force(spark):
    rows = documents(3, 150)
    base = [f"t{i}" for i in range(400)]
    for i in range(40):  # near copies of one text
        rows.append((1000 - i, " ".join(base[:i] + ["x"] + base[i + 1 :]), None, None, 0))
    got = {r.doc_id: r for r in near_duplicate_groups(frame(spark, rows), large=20).collect()}
    prints = [plain_fingerprint(r[1], 4) for r in rows]
    wanted = least_reachable(prints, [r[0] for r in rows], 4)
    assert [got[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert [got[r[0]].component_id for r in rows] == wanted
    assert len(set(wanted)) < len(rows) - 20


def test_null_ids_repeated_rows_and_empty_table(spark):
    got = near_duplicate_groups(frame(spark, [(None, "a b c d e", None, None, 0), (7, "a b c d e", None, None, 0), (7, "a b c d e", None, None, 0)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (7, 7), (7, 7)]
    assert near_duplicate_groups(frame(spark, [])).count() == 0


def test_index_links_dense_and_sparse_families():
    rng = random.Random(5)
    f = [rng.getrandbits(64) for _ in range(200)]
    f += [f[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(500)]
    f += [x ^ (1 << rng.randrange(64)) for x in f[:100]]
    f = np.array(sorted(set(f)), np.uint64)
    family = np.arange(len(f)) % 3
    order = np.lexsort([gray_rank(f), family])
    f, family = f[order], family[order]
    got = linked_groups(f, family, 4)
    for k in range(3):
        at = np.flatnonzero(family == k)
        assert got[at].tolist() == least_reachable([int(x) for x in f[at]], at.tolist(), 4)


def test_components_of_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n) if i != 100], "a long, b long")
    got = dict(connected_components(edges).collect())
    assert got == {i: 0 if i <= 100 else 101 for i in range(n + 1)}
