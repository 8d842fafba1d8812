"""All stages in a row over a small table."""

import random

import corpus_pipeline
from tests.llm.made_up import documents, frame, words
from tidewire.session import scratch_dir


def test_stages_keep_columns_and_clean_documents(spark):
    rows = [r for r in documents(8, 200)]
    rows = [(i, t, lang or "en", s, n) for i, t, lang, s, n in rows]
    base = scratch_dir(spark, "pipeline-test")
    docs = frame(spark, rows)
    docs.write.parquet(f"{base}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, base)
        assert left.columns == docs.columns, name
    got = corpus_pipeline.run(spark, base)
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(got.columns)
    assert 0 < got.select("doc_id").distinct().count() <= len(rows)


def test_one_copy_of_repeated_rows_survives(spark):
    rng = random.Random(5)
    text = {name: " ".join(words(rng, 80)) for name in ("repeated", "null ids", "mixed", "shares an id", "single")}
    rows = [(1, text["repeated"]), (1, text["repeated"]), (None, text["null ids"]), (None, text["null ids"]), (None, text["mixed"]), (2, text["mixed"]), (3, text["mixed"])]
    rows += [(4, text["shares an id"]), (4, "12 ??"), (None, "34 !!"), (5, text["single"])]
    left = frame(spark, [(i, t, None if i == 5 else "en", "s", len(t)) for i, t in rows])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
    got = sorted((r.text, r.doc_id) for r in left.collect())
    assert got == sorted([(text["repeated"], 1), (text["null ids"], None), (text["mixed"], 2), (text["shares an id"], 4), (text["single"], 5)], key=lambda x: x[0])


def test_columns_of_the_caller_stay_as_they_are(spark):
    """Names that the operators also use, a map, a long text and a null one."""
    rng = random.Random(6)
    extra = ["_evidence", "_text", "component_id", "n_words", "n_removed", "_key", "_source", "_name", "_copy", "_plan", "_shard", "digest", "evidence", "c0", "label", "fp"]
    rows = [(i, " ".join(words(rng, n)), "en", "s", 0, *[f"{c} {i}" for c in extra], {"k": i}) for i, n in enumerate([60, 80, 100, 30_000])]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra) + ", more map<string,long>"
    docs = spark.createDataFrame([*rows, (9, None, None, None, None, *[None] * len(extra), None)], schema)
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, "")
        assert left.schema.names == docs.schema.names, name
    got = {r.doc_id: r for r in left.collect()}
    assert sorted(got) == [0, 1, 2, 3]
    for r in rows:
        assert tuple(got[r[0]])[5:] == r[5:] and got[r[0]].text == r[1]


def test_empty_table(spark):
    base = scratch_dir(spark, "pipeline-test")
    frame(spark, []).write.parquet(f"{base}/documents.parquet")
    assert corpus_pipeline.run(spark, base).count() == 0
