"""Source targets against repeated resharing, and what the mix takes."""

import random
import re
from collections import Counter, defaultdict

from tests.llm.made_up import documents, frame
from tidewire.llm.mixing import mix_sources, mixing_counts


def reshared(sizes, most):
    """Share the total by weight; as long as shares are above their bound, set
    them to it and share the excess among the others."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full, target = sum(sizes.values()), set(), {}
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        over = {s for s in names if target[s] > most * sizes[s] and s not in full}
        if not over:
            return target
        full |= over


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_counts_and_mix(spark):
    rng = random.Random(2)
    rows = [(i, "a b\tc " * rng.randrange(1, 30), "en", f"s{min(rng.randrange(9), 5)}", 0) for i in range(400)]
    rows += [(1000, "x " * 50, None, "tiny", 0), (1001, "", None, "empty", 0), *[(2000 + r[0], *r[1:]) for r in documents(5, 20)]]
    df = frame(spark, rows)
    got = {r.doc_id: r for r in mixing_counts(df).collect()}
    sizes, taken = defaultdict(int), Counter()
    for r in rows:
        assert got[r[0]].size == len(words(r[1]))
        sizes[r[3]] += got[r[0]].size
        taken[r[3]] += got[r[0]].taken
        assert 0 <= got[r[0]].taken <= 3 * got[r[0]].size
    target = reshared(sizes, 3)
    for r in rows:
        assert abs(got[r[0]].target - target[r[3]]) < 1e-6 * max(1, target[r[3]]) and got[r[0]].source_size == sizes[r[3]]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 0.51
    mixed = Counter()
    for r in mix_sources(df).collect():
        mixed[r.doc_id] += len(words(r.text))
    assert mixed == Counter({i: r.taken for i, r in got.items() if r.taken})


def test_empty_table_and_no_words(spark):
    assert mixing_counts(frame(spark, [])).count() == 0
    got = mixing_counts(frame(spark, [(1, None, None, None, 0), (1, None, None, None, 0)])).collect()
    assert [(r.size, r.taken) for r in got] == [(0, 0)] * 2
    assert mix_sources(frame(spark, [(1, None, None, None, 0)])).count() == 0
