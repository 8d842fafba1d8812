"""Quality rules whose thresholds follow the data.

A text is measured by a few ratios.  For each ratio, the spread over the texts
of one language and source comes from quantile sketches, and a text is turned
away if it lies far outside.  So a source of short product notes and one of
long reports are each held against their own kind.  The fewer texts a source
has of a language, the more its thresholds lean on those of the whole language,
and those of a rare language on those of all texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import hash_spans, in_pieces, mix, one_array, window_hashes, words_of
from tidewire.session import checkpoint_dir

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))

#: Each ratio, and the distance from the middle half of its group that is
#: always allowed, however alike the group's texts are.
RATIOS = {
    ("n_symbols", "n_words"): 0.1,
    ("word_chars", "n_words"): 3.0,
    ("n_dup_lines", "n_words"): 0.05,
    ("n_repeat_words", "n_words"): 0.25,
    ("n_upper", "word_chars"): 0.15,
}


def _sum_by_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def measure(column) -> dict[str, np.ndarray]:
    """MEASURES of every text of a column."""
    w = words_of(column)
    inside = np.zeros(len(w.data) + 1, np.int64)
    np.add.at(inside, w.start, 1)
    np.add.at(inside, w.start + w.length, -1)
    begins_char = (w.data & 0xC0) != 0x80
    g = window_hashes(hash_spans(w.data, w.start, w.length), 3)
    at = np.flatnonzero(w.doc[: len(g)] == w.doc[2:]) if len(g) else np.zeros(0, np.int64)
    key = mix(g[at] ^ mix(w.doc[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    edges = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, np.minimum(again + 3, len(w.start)), -1)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in one_array(column).cast(pa.large_binary()).to_pylist()]
    return {
        "n_words": w.per_doc(),
        "word_chars": _sum_by_text(begins_char & (np.cumsum(inside[:-1]) > 0), w.offsets),
        "n_symbols": _sum_by_text(_SYMBOL[w.data], w.offsets),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": w.per_doc(np.cumsum(edges[:-1]) > 0),
        "n_upper": _sum_by_text(_UPPER[w.data], w.offsets),
    }


def measured(docs: DataFrame, text_col: str, others: dict[str, str]) -> DataFrame:
    """The given columns (output name to input column) and MEASURES of each row."""

    def work(batches):
        for batch in in_pieces(batches, 0):
            found = measure(batch.column(0))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *[pa.array(found[m].astype(np.int64)) for m in MEASURES]], names=[*others, *MEASURES])

    plain = docs.select(F.col(f"`{text_col}`").alias("text"), *[F.col(f"`{c}`").alias(n) for n, c in others.items()])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields[1:]] + [f"{m} long" for m in MEASURES])
    return plain.mapInArrow(work, schema)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source", spreads: float = 4.0, prior_texts: float = 20.0) -> DataFrame:
    """(doc_id, lang, source, measures, base_failed, kept) for every row.

    ``base_failed`` holds for texts of under 50 words and for those where more
    than half of the words lie in repeated three-word windows.  Of the others,
    a text is kept if none of its ratios lies more than ``spreads`` times the
    middle half's width, or the fixed allowance in RATIOS if that is larger,
    above the upper quartile of its language and source, or below the lower
    one.  Quartiles of a group are averaged with those of the wider one, which
    weigh as much as ``prior_texts`` texts: the language for a source, all
    texts for a language.  So thresholds move little with each new text.

    Null and empty texts have no words and fail.  Null languages and sources
    are groups like others.  Repeated rows come back as often as they came.
    """
    checkpoint_dir(docs.sparkSession)
    rows = measured(docs, text_col, {"doc_id": id_col, "lang": lang_col, "source": source_col})
    rows = rows.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")).checkpoint()
    names = [f"r{i}" for i in range(len(RATIOS))]
    values = rows.filter("not base_failed").select("lang", "source", *[F.try_divide(*r).alias(n) for n, r in zip(names, RATIOS)])
    sketches = values.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in names])

    ends = {f"{n}_{k}": F.kll_sketch_get_quantile_double(n, F.lit(q)) for n in names for k, q in (("low", 0.25), ("high", 0.75))}

    def quartiles(by: list[str], mark: str) -> DataFrame:
        merged = sketches.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names]).filter("n > 0")
        return merged.select(*[F.col(b).alias(f"{mark}_{b}") for b in by], F.struct("n", *[q.alias(e) for e, q in ends.items()]).alias(mark))

    def leaning(end: str, group: str, wider: Column) -> Column:
        n = F.col(f"{group}.n")
        return F.coalesce((n * F.col(f"{group}.{end}") + prior_texts * wider) / (n + prior_texts), wider)

    # One row for each language and source that occurs, with the quartiles it uses.
    groups = rows.select("lang", "source").distinct()
    own, lang, all_ = quartiles(["lang", "source"], "own"), quartiles(["lang"], "wider"), quartiles([], "widest")
    groups = groups.join(own, F.expr("lang <=> own_lang and source <=> own_source"), "left").join(lang, F.expr("lang <=> wider_lang"), "left").join(all_, F.lit(True), "left")
    groups = groups.select(F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), F.struct(*[leaning(e, "own", leaning(e, "wider", F.col(f"widest.{e}"))).alias(e) for e in ends]).alias("q"))

    outside = []
    for n, (ratio, allowed) in zip(names, RATIOS.items()):
        low, high = F.col(f"q.{n}_low"), F.col(f"q.{n}_high")
        room, value = F.greatest(F.lit(allowed), spreads * (high - low)), F.try_divide(*ratio)
        outside.append((value > high + room) | (value < low - room))
    judged = rows.join(groups, F.expr("lang <=> g_lang and source <=> g_source"), "left")
    far = reduce(lambda a, b: a | b, outside)
    return judged.select("doc_id", "lang", "source", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"))
