"""Removing passages that occur more than once in a collection of texts.

A window is ``window`` consecutive words of one text.  Every word covered by
a window whose word sequence also starts at another place, in the same text or
another, is removed.

Texts are dealt to shards of a few MB by a hash of their id, and the work goes
over the shards three times; Spark shuffles the texts once and reads that
shuffle again.

1. *Candidates.*  Each window is represented by one short phrase in it, chosen
   by least hash, so equal windows choose equal phrases.  About one phrase in
   twelve words is counted over the whole collection.
2. *Confirmation.*  Windows whose phrase recurs are counted by a 128-bit hash.
   Those that occur twice or more form the recurring passages.
3. *Location.*  Each shard compiles an Aho-Corasick automaton of phrases from
   its recurring passages, one in every passage of a window's length, and
   streams all its texts through it.  Each hit names the windows that could
   hold the passage, which are then checked.

A shard only gets the passages that occur in it, so each text is streamed
once, however many passages the collection has.  A passage that occurs in
very many texts adds one row for each shard to each count.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.words import hash_spans, keep_words, member, mix, sliding_min, window_hashes, words_of

#: Words in the phrase that represents a window, and in an automaton's phrase.
CHOSEN, SOUGHT = 12, 6
_SECOND = 0xD6E8FEB86659FD93


def shard_count(docs: DataFrame, text_col: str, shard_mb: float = 4.0, least: int = 64) -> int:
    """Shards of about shard_mb of text each."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(least, int(total / (shard_mb * 1e6)) + 1)


def _rows_in_order(table: pa.Table) -> pa.Table:
    """The same order whenever a shard is read: by id, then text."""
    return table.sort_by([("_key", "ascending"), ("_text", "ascending")])


class _Shard:
    """Words of one shard and the hashes of its windows."""

    def __init__(self, table: pa.Table, window: int):
        self.words = w = words_of(table["_text"])
        self.hashes = hash_spans(w.data, w.start, w.length)
        n = max(0, len(w.doc) - window + 1)
        self.inside = w.doc[:n] == w.doc[window - 1 :] if n else np.zeros(0, bool)
        self.window, self.chosen = window, min(CHOSEN, window)

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all short phrases, and for each window the place of the
        one that represents it: the least hash, the first of equal ones."""
        g = window_hashes(self.hashes, self.chosen)
        bits = np.uint64(max(1, len(g).bit_length()))
        places = (g >> bits << bits) | np.arange(len(g), dtype=np.uint64)
        least = sliding_min(places, self.window - self.chosen + 1)
        return g, (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The two halves of the windows' hashes."""
        return window_hashes(self.hashes, self.window)[at], window_hashes(self.hashes, self.window, _SECOND)[at]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _candidates(window: int):
    def work(table: pa.Table) -> pa.Table:
        s = _Shard(table, window)
        g, place = s.phrases()
        found, n = np.unique(g[np.unique(place[s.inside])], return_counts=True)
        shard = table["_shard"][0].as_py()
        return pa.table({"h": _signed(found), "shard": pa.array(np.full(len(found), shard, np.int32)), "n": pa.array(np.minimum(n, 2).astype(np.int32))})

    return work


def _windows(window: int):
    def work(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        first, a, b, n, shard = none, none, none, none, 0
        if texts.num_rows and recurring.num_rows:
            shard = texts["_shard"][0].as_py()
            s = _Shard(_rows_in_order(texts), window)
            g, place = s.phrases()
            at = np.flatnonzero(s.inside)
            at = at[member(g[place[at]].view(np.int64), np.sort(recurring["h"].to_numpy()))]
            a, b = s.keys(at)
            a, first, n = np.unique(a, return_index=True, return_counts=True)
            b, first = b[first], at[first]
        return pa.table({"a": _signed(a), "b": _signed(b), "shard": pa.array(np.full(len(a), shard, np.int32)), "at": pa.array(first.astype(np.int32)), "n": pa.array(np.minimum(n, 2).astype(np.int32))})

    return work


def passage_phrases(at: np.ndarray, window: int) -> np.ndarray:
    """Word places of phrases such that every window that starts at one of the
    sorted places, taken in runs of neighbours, holds a whole phrase."""
    if not len(at):
        return at
    sought = min(SOUGHT, window)
    step = window - sought + 1
    begins = np.flatnonzero(np.append(True, np.diff(at) != 1))
    lengths = np.diff(np.append(begins, len(at)))
    counts = -(-lengths // step)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(at[begins], counts) + within * step + step - 1


def locate(s: _Shard, at: np.ndarray) -> np.ndarray:
    """Which windows of the shard equal one that starts at the given places,
    found by streaming the texts through an automaton."""
    w, sought = s.words, min(SOUGHT, s.window)
    hit = np.zeros(len(s.inside), dtype=bool)
    if not len(at):
        return hit
    # One blank around each word, and a line feed, which no word holds, between texts.
    gap = 1 + 2 * np.append(False, w.doc[1:] != w.doc[:-1]).astype(np.int64)
    begin = np.cumsum(w.length + gap) - w.length
    stream = np.full(begin[-1] + w.length[-1] + 1, 32, np.uint8)
    from_word = np.repeat(begin - w.start, w.length)
    inner = np.arange(w.length.sum()) - np.repeat(np.cumsum(w.length) - w.length, w.length) + np.repeat(w.start, w.length)
    stream[inner + from_word] = w.data[inner]
    stream[begin[gap == 3] - 2] = 10
    text = stream.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    first = passage_phrases(at, s.window)
    for i, j in zip((begin[first] - 1).tolist(), (begin[first + sought - 1] + w.length[first + sought - 1] + 1).tolist()):
        automaton.add_word(text[i:j])
    automaton.make_automaton()
    ends = np.fromiter((e for e, _ in automaton.iter(text)), np.int64)
    place = np.searchsorted(begin, ends) - sought
    edges = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(edges, np.maximum(place - (s.window - sought), 0), 1)
    np.add.at(edges, place + 1, -1)
    maybe = np.flatnonzero((np.cumsum(edges)[: len(hit)] > 0) & s.inside)
    a, b = s.keys(np.concatenate([at, maybe]))
    both = mix(a) ^ b
    hit[maybe] = member(both[len(at) :], np.sort(both[: len(at)]))
    return hit


def _remove(window: int, schema: pa.Schema, names: list[str], text_at: int):
    def work(texts: pa.Table, passages: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return schema.empty_table()
        texts = _rows_in_order(texts)
        s = _Shard(texts, window)
        w = s.words
        at = np.flatnonzero(locate(s, np.sort(passages["at"].to_numpy()).astype(np.int64)))
        edges = np.zeros(len(w.start) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        gone = np.cumsum(edges)[:-1] > 0
        columns = [texts[c] for c in names]
        columns[text_at] = keep_words(w, ~gone)
        return pa.table([*columns, pa.array(w.per_doc()), pa.array(w.per_doc(gone))], schema=schema)

    return work


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Documents without the passages that occur more than once.

    Every row of ``docs`` comes back with all its columns, the text without
    the words of repeated windows, and two more columns, ``n_words`` and
    ``n_removed``.  White space between kept words stays as it was.  A null or
    empty text has no words and comes back empty.  Rows may repeat, and ids
    may be null or repeat: each row counts as a text of its own.  Columns of
    the input named ``n_words`` or ``n_removed`` are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    count = shard_count(docs, text_col)
    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    # Internal names differ from any column of the input.
    plain = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)], key.alias("_key"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    plain = plain.drop(f"c{names.index(text_col)}").withColumn("_shard", F.pmod(F.xxhash64("_key", "_text"), F.lit(count)).cast("int"))
    by_shard = plain.groupBy("_shard")

    total = F.sum("n").over(Window.partitionBy("h"))
    phrases = by_shard.applyInArrow(_candidates(window), "h long, shard int, n int").withColumn("total", total).filter("total > 1")
    windows = by_shard.cogroup(phrases.select("h", F.col("shard").alias("_shard")).groupBy("_shard")).applyInArrow(_windows(window), "a long, b long, shard int, at int, n int")
    total = F.sum("n").over(Window.partitionBy("a", "b"))
    passages = windows.withColumn("total", total).filter("total > 1").select("at", F.col("shard").alias("_shard"))

    text_at = names.index(text_col)
    fields = [docs.schema[c] for c in names]
    inner = T.StructType([T.StructField(f"c{i}", T.StringType() if i == text_at else f.dataType) for i, f in enumerate(fields)] + [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    inside = [f"c{i}" if i != text_at else "_text" for i in range(len(names))]
    out = by_shard.cogroup(passages.groupBy("_shard")).applyInArrow(_remove(window, to_arrow_schema(inner), inside, text_at), inner)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "n_words", "n_removed")
