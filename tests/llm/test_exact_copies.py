"""Exact copies against a plain grouping, and the filters that screen them."""

import hashlib
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made_up import documents, frame
from tidewire.llm.exact_copies import exact_copies, same_bytes
from tidewire.llm.fuse_filter import fuse_filter


def plainly(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    out = []
    for text, members in groups.items():
        keep = min(members)[3]
        out += [(i, keep, len(members), hashlib.sha256(text.encode()).hexdigest()) for *_, i in members]
    return sorted(out, key=str)


def test_equals_a_plain_grouping(spark):
    rows = documents(11, 150)
    rows += [(2000 + i, rows[i % 40][1].replace(" ", " " * (i % 3)), None, None, 0) for i in range(300)]
    rows += [(5000 + i, " very  common\n", "en", "s", 0) for i in range(400)] + [rows[3], rows[3], (None, "no id", None, None, 0), (None, "no id", None, None, 0), (None, rows[5][1], None, None, 0)]
    for delivery in (None, F.lit(0), F.coalesce(F.col("doc_id") % 7, F.lit(-1))):
        got = exact_copies(frame(spark, rows), delivery=delivery).collect()
        assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=str) == plainly(rows)
        kept = [r for r in got if r.kept]
        assert len({r.text_sha256 for r in kept}) == len(kept) == len({r.text_sha256 for r in got})
        assert all(r.doc_id == r.keep_id for r in kept)


def test_empty_table(spark):
    assert exact_copies(frame(spark, [])).count() == 0


def test_equal_digests_of_different_texts_stay_apart(spark):
    rows = [(b"x", 0, "a"), (b"x", 1, "b"), (b"x", 2, "a"), (b"y", 1, "a"), (b"y", 3, "a"), (b"y", 3, "a")]
    got = same_bytes(spark.createDataFrame(rows, "digest binary, delivery long, text string")).collect()
    assert sorted((bytes(r.digest), r.delivery, r.home) for r in got) == [(b"x", 0, 0), (b"x", 1, 1), (b"x", 2, 0), (b"y", 1, 1), (b"y", 3, 1)]


def test_filters_find_all_keys_and_few_others():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 10, 100, 5000, 300_000):
        keys = np.unique(rng.integers(0, 2**63, 2 * n + 1000).astype(np.uint64))
        own, others = keys[::2][:n], keys[1::2]
        made = fuse_filter(own)
        assert made.holds(own).all()
        assert made.holds(others).mean() < 0.02
        assert len(made.marks) <= 200 + 1.3 * n
