"""Repeated-passage removal against a direct count of all windows."""

import re
from collections import Counter

import numpy as np

from tests.llm.made_up import documents, frame
from tidewire.llm.repeats import passage_phrases, remove_repeated_passages
from tidewire.llm.words import hash_spans, window_hashes, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, window):
    split = [WORD.findall(t or "") for t in rows]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append([x for i, x in enumerate(w) if i not in gone])
    return split, out


def check(spark, rows, window):
    got = {r.doc_id: r for r in remove_repeated_passages(frame(spark, rows), window=window).collect()}
    split, kept = brute([r[1] for r in rows], window)
    assert len(got) == len(rows)
    for r, w, k in zip(rows, split, kept):
        assert WORD.findall(got[r[0]].text) == k, r[0]
        assert (got[r[0]].n_words, got[r[0]].n_removed) == (len(w), len(w) - len(k))
        if len(k) == len(w):
            assert got[r[0]].text == (r[1] or "")


def test_equals_brute_force(spark):
    check(spark, documents(1), 35)
    check(spark, documents(2, 60), 8)


def test_repeats_inside_one_text(spark):
    phrase = " ".join(f"p{i}" for i in range(40))
    check(spark, [(1, f"{phrase} and then {phrase}", "en", "a", 0), (2, "word " * 36, "en", "a", 0), (3, "lone " * 35, "en", "a", 0)], 35)


def test_repeated_rows_and_other_columns(spark):
    text = " ".join(f"q{i}" for i in range(50))
    df = spark.createDataFrame([(None, text, 1), (None, text, 2), (5, "short", 3)], "doc_id long, text string, n_words int")
    got = remove_repeated_passages(df).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in got) == [(0, 50, 50, ""), (0, 50, 50, ""), (5, 1, 0, "short")]


def test_empty_table(spark):
    assert remove_repeated_passages(frame(spark, [])).count() == 0


def test_every_window_of_a_run_holds_a_phrase():
    at = np.array([0, 1, 2, 50, 51] + list(range(100, 240)))
    places = set(passage_phrases(at, 35).tolist())
    for i in at.tolist():
        assert any(i <= p and p + 6 <= i + 35 for p in places)


def test_equal_words_have_equal_hashes():
    import pyarrow as pa

    w = words_of(pa.array(["longer-than-eight-bytes a b", None, "a b longer-than-eight-bytes", "b"]))
    h = hash_spans(w.data, w.start, w.length)
    assert h[0] == h[5] and h[1] == h[3] and len(set(h.tolist())) == 3
    pairs = window_hashes(h, 2)
    assert pairs[1] == pairs[3] and len(pairs) == 6
