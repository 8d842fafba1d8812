"""Token counts against all segmentations of short words."""

from itertools import combinations

from tests.llm.made_up import frame
from tidewire.llm.token_counts import TokenCounts, count_tokens

SCORES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "▁ab": -6.0, "ba": -4.5, "bab": -4.6, "é": -5.0}


def best_count(word):
    text, found = "▁" + word, []
    for n in range(len(text)):
        for cuts in combinations(range(1, len(text)), n):
            parts = [text[i:j] for i, j in zip((0, *cuts), (*cuts, len(text)))]
            if all(p in SCORES or len(p) == 1 for p in parts):
                size = lambda p: 1 if p in SCORES else len(p.encode())
                found.append((-sum(SCORES.get(p, size(p) * (-16.0)) for p in parts), sum(map(size, parts))))
    return min((round(s, 9), n) for s, n in found)[1]


def test_equals_all_segmentations():
    words = {"a", "b", "ab", "abab", "bababab", "abba", "aé", "éxb", "xü漢a", "babbab", "aaaaaaa"}
    counts = TokenCounts(SCORES)
    counts.learn({w.encode() for w in words})
    assert {w: counts[w.encode()] for w in words} == {w: best_count(w) for w in words}


def test_documents(spark):
    got = {r.doc_id: r for r in count_tokens(frame(spark, [(1, "the cat the cat", None, None, 0), (2, "the cat", None, None, 0), (3, None, None, None, 0), (4, " \n", None, None, 0), (2, "the cat", None, None, 0)])).collect()}
    assert got[1].n_tokens == 2 * got[2].n_tokens > 0 and (got[1].n_words, got[2].n_words) == (4, 2)
    assert got[3].n_tokens == got[4].n_tokens == 0
    assert count_tokens(frame(spark, [])).count() == 0
