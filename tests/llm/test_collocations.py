"""Collocations against a plain count, and what the summaries guarantee."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tests.llm.made_up import documents, frame
from tidewire.llm.collocations import MisraGries, mine_collocations


def plainly(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = Counter()
        for p, a in found.items():
            for q in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[q] = max(inside[q], a)
        rows = []
        for p, a in found.items():
            if inside[p] >= a:
                continue
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_equals_a_plain_count(spark):
    rng = random.Random(3)
    rows = documents(7, 60)
    texts = []
    for i in range(150):
        w = [f"W{min(rng.randrange(1, 60), rng.randrange(1, 60))}{rng.choice(['', '', '', ',', '.', ' é!'])}" for _ in range(rng.randrange(120))]
        texts.append(rng.choice([" ", "\t ", "  "]).join(w) + rng.choice(["", "\n", " new york city hall\nnew york city\r\nhall"]))
    rows += [(1000 + i, t, rng.choice(["en", "en", "fr", None]), "s", 0) for i, t in enumerate(texts)]
    rows += [(1, "hot phrase here " * 2000, "en", None, 0)] * 2
    got = sorted(tuple(r) for r in mine_collocations(frame(spark, rows), least=5, top=200).collect())
    assert got == plainly(rows, 5, 200)
    assert {r[0] for r in got} >= {"en", "fr", "und"}


def test_nothing_frequent(spark):
    assert mine_collocations(frame(spark, [])).count() == 0
    assert mine_collocations(frame(spark, [(1, None, None, None, 0), (2, "a b c", "en", None, 0)])).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    for least, spread in ((5, 1.3), (50, 1.1), (100, 1.5)):
        enough = 80_000 // least + 1
        for room in (8, enough):
            summary, seen = MisraGries(least, room), []
            for _ in range(40):
                keys, counts = np.unique(rng.zipf(spread, 2000) % 100_000, return_counts=True)
                summary.merge(keys, counts)
                seen.append((keys, counts))
            total = np.bincount(np.concatenate([k for k, _ in seen]), np.concatenate([c for _, c in seen]))
            assert set(np.flatnonzero(total >= least)) <= set(summary.frequent())
            short = total[summary.keys] - summary.counts
            assert (short >= 0).all() and (short <= summary.taken).all() and summary.taken < least
        assert summary.room == enough
