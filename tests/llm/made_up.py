"""Small made-up collections for the tests: random words with planted copies,
near copies and shared passages, and odd rows."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(seed=1, n=120):
    rng = random.Random(seed)
    shared = [" ".join(words(rng, k)) for k in (34, 35, 36, 90)]
    rows = []
    for i in range(n):
        w = words(rng, rng.randrange(1, 160))
        if i % 5 == 0:
            at = rng.randrange(len(w))
            w[at:at] = shared[i % 4].split(" ")
        if i % 7 == 3 and rows:
            w = rows[rng.randrange(len(rows))][1].split()
            if w and i % 2:
                w[rng.randrange(len(w))] = "changed"
        gaps = [" ", "\n", "\t", "  ", "\r\n"]
        rows.append((i, "".join(x + rng.choice(gaps) for x in w), rng.choice(["en", "de", None]), f"s{rng.randrange(3) if i % 3 else 0}"))
    odd = [None, "", " \n\t ", "one", " blank is a word ", "x " * 3000, "é" * 20000, "Ab aB " * 40, "a\x1cb \x85 c"]
    rows += [(n + i, t, None, None) for i, t in enumerate(odd)]
    return [(i, t, l, s, len(t or "")) for i, t, l, s in rows]


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


__all__ = ["DOCS", "documents", "frame", "words"]
