"""Quality measures one by one, and thresholds that follow the group."""

import random
import re
from collections import Counter

from tests.llm.made_up import DOCS, documents, frame
from tidewire.llm.quality import judge_quality


def plain_measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    again = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_measures_equal_a_plain_count(spark):
    rows = documents(4) + [(900, "a|b <c> 100%\nsame line\nsame line\n\n\nsame line ", "en", "s", 0)]
    got = {r.doc_id: r for r in judge_quality(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g, m = got[r[0]], plain_measures(r[1])
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == m
        assert g.base_failed == (m[0] < 50 or 100 * m[4] > 50 * m[0])
        assert not (g.base_failed and g.kept)


def test_thresholds_follow_language_and_source(spark):
    """Code is full of symbols; the same share of them in prose is unusual."""
    rng = random.Random(1)
    text = lambda mark: " ".join(f"w{rng.randrange(9999)}{mark if i % 2 else ''}" for i in range(80))
    rows = [(i, text("#"), "en", "code", 0) for i in range(300)] + [(1000 + i, text(""), "en", "prose", 0) for i in range(300)]
    rows += [(2000, text("#"), "en", "prose", 0), (2001, text(""), "en", "rare", 0)]
    got = {r.doc_id: r.kept for r in judge_quality(frame(spark, rows)).collect()}
    assert all(got[r[0]] for r in rows if r[0] != 2000) and not got[2000]


def test_verdicts_do_not_turn_with_one_more_text(spark):
    """Sources of code with 199, 200 and 201 texts, beside much more prose."""
    rng = random.Random(2)
    text = lambda mark: " ".join(f"w{rng.randrange(9999)}{mark if i % 2 else ''}" for i in range(80))
    rows = [(i, text(""), "en", "prose", 0) for i in range(2000)]
    for n in (199, 200, 201):
        rows += [(10000 * n + i, text("#"), "en", f"code {n}", 0) for i in range(n)]
    assert judge_quality(frame(spark, rows)).filter("not kept").count() == 0


def test_empty_table(spark):
    assert judge_quality(frame(spark, [], DOCS)).count() == 0
