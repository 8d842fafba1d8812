"""Language of made-up texts whose letters, declarations and hosts differ."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tests.llm.made_up import frame
from tidewire.llm.languages import TextModel, identify_languages, page_evidence

SYLLABLES = {"en": "th er ing and ou", "de": "sch ein ung ich keit", "fr": "eau ré que tion oi"}


def text(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))


def test_held_out_accuracy_and_weak_texts(spark):
    rng = random.Random(4)
    rows, true = [], {}
    for i in range(900):
        true[i] = rng.choice(list(SYLLABLES))
        wrong = rng.random() < 0.1
        rows.append((i, text(rng, true[i], 40), rng.choice(list(SYLLABLES)) if wrong else true[i] if i % 4 else None, f"host-{true[i]}", 0))
    rows += [(2000, "x y", None, "host-fr", 0), (2001, "x y", "de", "new", 0), (2002, None, "de", "host-de", 0), (2003, "12 ??", "de", None, 0)]
    got = {r.doc_id: r for r in identify_languages(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].language == t and got[i].kept for i, t in true.items()) >= 0.99 * len(true)
    assert (got[2001].language, got[2002].language, got[2003].kept) == ("de", None, False)


def test_rare_languages_among_many_copies(spark):
    rng = random.Random(6)
    true = ["en"] * 1200 + ["de"] * 400 + ["fr"] * 12
    rows = [(i, text(rng, lang, 40), lang, "web", 0) for i, lang in enumerate(true)]
    rows += [(5000 + i, rows[0][1], "en", "web", 0) for i in range(3000)]
    # Made up for the test: a label that only wrong declarations have.
    rows += [(9000 + i, text(rng, "en", 40), "xx", "web", 0) for i in range(12)]
    got = {r.doc_id: r for r in identify_languages(frame(spark, rows)).collect()}
    assert [i for i, lang in enumerate(true) if got[i].language != lang or not got[i].kept] == []


def test_no_labels_and_empty_table(spark):
    assert identify_languages(frame(spark, [])).count() == 0
    assert [r.kept for r in identify_languages(frame(spark, [(1, "some text", None, None, 0)])).collect()] == [False]


def test_page_evidence(spark):
    html = "<html class=a lang='FR-fr'><style>p{}</style><p>texte</p></html>"
    pages = spark.createDataFrame([(1, "https://me@Blog.Example.org:80/x", html), (2, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in page_evidence(pages).collect()}
    assert (got[1].host, got[1].suffix, got[1].declared, got[1].text.split()) == ("blog.example.org", "org", "fr", ["texte"])
    assert got[2].host is None and got[2].declared is None


def test_long_texts_take_little_memory():
    scores = np.random.default_rng(1).random((3, 1 << 18))
    model = TextModel(["de", "en", "fr"], scores, np.ones(3) / 3)
    part = "made-up text, été "
    tracemalloc.start()
    logs, n = model.evidence(pa.array(["ab", part * 400_000, None, part]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(part.encode()) * 400_000
    short, m = model.evidence(pa.array([part, part * 2]))
    assert n.tolist() == [0, m[0] + 399_999 * (m[1] - m[0]), 0, m[0]]
    np.testing.assert_allclose(logs[[1, 3]], [short[0] + 399_999 * (short[1] - short[0]), short[0]])
