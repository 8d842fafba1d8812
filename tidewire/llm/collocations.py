"""Phrases whose words keep together: mining collocations from whole texts.

A phrase of two to five words is frequent if it occurs ``least`` times in the
texts of its language.  Nearly all word sequences are rare, and there are far
too many to count them all, so the texts are read twice for each answer:

1. *Summaries.*  Sequences are counted per batch of texts and dealt by hash to
   partitions, each of which keeps a Misra-Gries summary: a bounded set of
   counters from which the same amount is taken whenever it overflows.  What was
   taken in all stays below ``least``, so every frequent sequence survives.
2. *Exact counts.*  Survivors are counted again, now as text, and so are all
   their parts.

Pairs are summarised first.  A longer phrase can only be frequent if all pairs
in it are, which leaves few longer ones to look at.  Survivors reach the texts
as a bit array of bounded size; a bit that is shared by chance only adds a
phrase to the exact count.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.sieve import Sieve, sieve_of
from tidewire.llm.words import Words, bytes_of, hash_spans, in_pieces, mix, words_in
from tidewire.session import checkpoint_dir

#: A-Z become a-z, and every mark that ends a piece of text a line feed.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\v\f\r")] = 10


_ODD = np.uint64(0x9E3779B97F4A7C15)


class MisraGries:
    """Counters of the most frequent keys of a stream, in bounded memory.

    A counter falls short of its key's true count by ``taken`` at most, and
    ``taken`` stays below ``least``: always so if there is room for more
    counters than the stream's mass divided by ``least``.  If there is less,
    room is added as needed.
    """

    def __init__(self, least: int, room: int):
        self.least, self.room, self.taken = least, room, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add another summary's counters, or plain counts."""
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
        keys, counts = keys[begins], np.add.reduceat(counts, begins) if len(keys) else counts
        while len(keys) > self.room:
            at = len(keys) - self.room - 1
            least_kept = int(np.partition(counts, at)[at])
            if self.taken + least_kept >= self.least:
                self.room *= 2
                continue
            self.taken += least_kept
            stay = counts > least_kept
            keys, counts = keys[stay], counts[stay] - least_kept
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """All keys that can have occurred ``least`` times."""
        return self.keys[self.counts + self.taken >= self.least]


class _Phrases:
    """Word sequences of a batch of texts.  None crosses a mark that ends a piece."""

    def __init__(self, texts, languages):
        data, offsets = bytes_of(texts)
        self.words = w = words_in(_PLAIN[data], offsets)
        self.languages = pc.fill_null(languages, "und").dictionary_encode()
        known = np.array([zlib.crc32(x.encode()) for x in self.languages.dictionary.to_pylist()], np.uint64)
        self.language = self.languages.indices.to_numpy()[w.doc]
        salt = mix(known + np.uint64(1))[self.language]
        self.hashes = hash_spans(w.data, w.start, w.length)
        self.first = mix(self.hashes ^ salt)
        piece = np.searchsorted(np.flatnonzero(w.data == 10), w.start)
        new = (w.doc[1:] != w.doc[:-1]) | (piece[1:] != piece[:-1])
        self.unit = np.cumsum(np.append(False, new)[: len(w.doc)], dtype=np.int32)

    def single(self) -> tuple[np.ndarray, np.ndarray]:
        """Place and hash of every word, by language."""
        return np.arange(len(self.first)), self.first

    def longer(self, at: np.ndarray, h: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the sequences of k words that begin with given
        ones of k - 1."""
        there = np.flatnonzero(self.unit[at] == self.unit[np.minimum(at + (k - 1), len(self.unit) - 1)])
        if len(there) and at[there[-1]] + k > len(self.unit):
            there = there[at[there] + k <= len(self.unit)]
        at = at[there]
        return at, mix(h[there] * _ODD ^ self.hashes[at + (k - 1)])

    def spelled(self, at: np.ndarray, k: np.ndarray) -> pa.Array:
        """The words of sequences, joined by single blanks."""
        return joined(self.words, at, k)


def joined(w: Words, first: np.ndarray, k: np.ndarray) -> pa.Array:
    """k words from each given one on as strings with single blanks between."""
    word = np.repeat(first - np.cumsum(k) + k, k) + np.arange(k.sum())
    size = w.length[word] + 1  # each with a blank after it
    until = np.cumsum(size)
    source = np.repeat(w.start[word] - until + size, size) + np.arange(size.sum())
    out = w.data[np.minimum(source, len(w.data) - 1)] if len(w.data) else np.zeros(0, np.uint8)
    out[until - 1] = 32
    last = until[np.cumsum(k) - 1] - 1
    out = np.delete(out, last)
    offsets = np.append(0, last - np.arange(len(last))).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes())]).cast(pa.string())


#: Parts of a language whose phrases are ranked apart first.
_PARTS = 256
#: A partition's share of all word sequences, at most and on average.
_MASS = 50_000_000
def _survivors(texts: DataFrame, size: int, lengths: range, least: int, pairs: Sieve | None = None) -> DataFrame:
    """(h) of every sequence that can be frequent, and of few others.  size: bytes
    of all texts; every other one begins a word at most."""
    parts = size // 2 * len(lengths) // _MASS + 1
    room = size // 2 * len(lengths) // parts // least + 1
    sieve = texts.sparkSession.sparkContext.broadcast(pairs)
    ends = np.linspace(-(2.0**63), 2.0**63, parts + 1)[1:-1].astype(np.int64)

    def count(batches):
        """For each batch of texts, one row of keys and counts for each partition."""
        for batch in in_pieces(batches, 0, 4):
            p = _Phrases(batch.column(0), batch.column(1))
            at, h = p.single()
            found = [h] if 1 in lengths else []
            for k in range(2, lengths[-1] + 1):
                at, h = p.longer(at, h, k)
                if sieve.value and k == 2:
                    likely = np.zeros(len(p.unit), bool)
                    likely[at] = sieve.value.holds(h.view(np.int64))
                if sieve.value:
                    stay = likely[at + (k - 2)]
                    at, h = at[stay], h[stay]
                if k in lengths:
                    found.append(h)
            keys, n = np.unique(np.concatenate(found).view(np.int64), return_counts=True)
            cuts = [0, *np.searchsorted(keys, ends).tolist(), len(keys)]
            rows = [(keys[i:j].tobytes(), n[i:j].astype(np.int32).tobytes()) for i, j in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], names=["part", "keys", "counts"])

    def summarise(batches):
        summary, waiting = MisraGries(least, room), []

        def merge():
            summary.merge(np.frombuffer(b"".join(k for k, _ in waiting), np.int64), np.frombuffer(b"".join(n for _, n in waiting), np.int32).astype(np.int64))
            waiting.clear()

        for batch in batches:
            for row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                waiting.append(row)
                if sum(len(k) for k, _ in waiting) > 16_000_000:
                    merge()
        merge()
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent())], names=["h"])

    return texts.mapInArrow(count, "part int, keys binary, counts binary").repartitionById(parts, "part").mapInArrow(summarise, "h long").checkpoint()


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100) -> DataFrame:
    """(lang, phrase, n) of every sequence of up to ``longest`` words that occurs
    at least ``least`` times in a language.  The empty phrase stands for all
    words of the language and is always there."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    short = _survivors(texts, size, range(1, min(longest, 2) + 1), least)
    known = short
    if longest > 2:
        known = short.unionByName(_survivors(texts, size, range(3, longest + 1), least, sieve_of(short)))
    sieve = texts.sparkSession.sparkContext.broadcast(sieve_of(known))

    def count(batches):
        for batch in in_pieces(batches, 0, 4):
            p = _Phrases(batch.column(0), batch.column(1))
            own, every = np.unique(p.language, return_counts=True)
            first, size, n = [], [], []
            at, h = p.single()
            for k in range(1, longest + 1):
                if k > 1:
                    at, h = p.longer(at, h, k)
                there = sieve.value.holds(h.view(np.int64))
                _, once, often = np.unique(h[there], return_index=True, return_counts=True)
                first.append(at[there][once])
                size.append(np.full(len(once), k))
                n.append(often)
                if k > 1:  # what is rare doesn't begin anything frequent
                    at, h = at[there], h[there]
            first = np.concatenate(first)
            names = p.languages.dictionary.take(pa.array(np.concatenate([own, p.language[first]])))
            phrases = pa.concat_arrays([pa.array([""] * len(own), pa.string()), p.spelled(first, np.concatenate(size))])
            yield pa.RecordBatch.from_arrays([names.cast(pa.string()), phrases, pa.array(np.concatenate([every, *n]).astype(np.int64))], names=["lang", "phrase", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 5, least: int = 100, top: int = 2000, absorbed_percent: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases.

    Words are lower-cased (A-Z only) and split at blanks and tabs; a phrase never
    crosses one of ``.,;:!?`` or a line's end.  a, l, r: how often the phrase,
    its first part and its rest occur, n: all words of the language.  The score
    is 1000 a n / (l r), rounded down, at the cut that makes it least, the
    earliest of equal ones.  A phrase is left out if a longer frequent one that
    holds it occurs ``absorbed_percent`` of its times.  Ties go to the more
    frequent phrase, then to the first by bytes.

    Null texts have no words; a null language is called ``und``.  Repeated rows
    count as often as they come.  No frequent phrase gives no rows.
    """
    counts = phrase_counts(docs, text_col, lang_col, longest, least)
    words = F.split("phrase", " ")
    found = counts.filter("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    part = lambda begin, n: F.array_join(F.slice("words", begin, n), " ")
    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: part(i, k))))
    longer = found.filter("size > 2").select("lang", F.explode(within).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {int(absorbed_percent)} * a")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for name, column in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(column), F.col("n").alias(name)), ["lang", column])
    # Each language is dealt out in parts, from its total to its best phrases.
    total = counts.filter("phrase = ''").select("lang", "n", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("part"))
    cuts = cuts.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)).cast("int")).join(total, ["lang", "part"])
    wide = "cast({} as decimal(19,0))".format
    cuts = cuts.withColumn("score", F.expr(f"({wide('1000 * a')} * {wide('n')}) div ({wide('l')} * {wide('r')})"))
    best = cuts.groupBy("lang", "part", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("best")).select("lang", "part", "phrase", "best.*")
    order, ranked = [F.desc("score"), F.desc("a"), "phrase"], best
    for by in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
