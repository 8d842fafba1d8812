"""The language of a text from several kinds of evidence.

Letters speak through a model of three-byte sequences, fitted to labelled
texts.  What a page or record declares counts as much as declarations of that
kind have been right so far, and the host that a text comes from brings the mix
of languages seen there.  Hosts with few texts lean on their address suffix,
rare suffixes on the whole collection.  All of these counts come from grouped
sums over every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.words import bytes_of, in_pieces
from tidewire.session import checkpoint_dir

_CODE = np.zeros(256, np.int32)  # 0: neither a letter nor part of one
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27 + np.arange(128) % 37


#: Bytes of text taken at once, since the arrays made from them are fifty times as large.
_STEP = 1 << 19


def _sequences(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every three bytes that hold a letter, as numbers, and their text, in
    several parts."""
    for begin in range(0, len(data) - 2, _STEP):
        c = _CODE[data[begin : begin + _STEP + 2]]
        found = c[:-2] * 4096 + c[1:-1] * 64 + c[2:]
        at = np.flatnonzero(found)
        doc = np.searchsorted(offsets, at + begin, side="right") - 1
        inside = at + begin + 2 < offsets[doc + 1]
        if inside.any():
            yield found[at[inside]], doc[inside]


@dataclass
class TextModel:
    languages: list[str]
    scores: np.ndarray  # language by sequence: log probability
    shares: np.ndarray  # of each language in the labelled texts

    def evidence(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each text by language, and how many sequences it has."""
        data, offsets = bytes_of(column)
        logs, n = np.zeros((len(offsets) - 1, len(self.scores))), np.zeros(len(offsets) - 1, np.int64)
        for found, doc in _sequences(data, offsets):
            own, doc = slice(doc[0], doc[-1] + 1), doc - doc[0]
            logs[own] += np.stack([np.bincount(doc, weights=s[found]) for s in self.scores], axis=1)
            n[own] += np.bincount(doc)
        return logs, n


def fit_text_model(rows: DataFrame, text_col: str, label_col: str, sample: int = 1000, enough: int = 10) -> TextModel:
    """Fit to about ``sample`` different texts of each label.

    A label counts as a language if ``enough`` different texts in the whole
    table have it, or a hundredth of them in a table with few.
    """
    checkpoint_dir(rows.sparkSession)
    labelled = rows.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{label_col}`").alias("label")).filter("text is not null and label is not null").withColumn("h", F.xxhash64("text"))
    sizes = labelled.select("label", "h").distinct().groupBy("label").agg(F.count("*").alias("texts")).checkpoint()
    different = sizes.agg(F.sum("texts")).first()[0] or 0
    known = sizes.filter(F.col("texts") >= min(enough, 0.01 * different))
    # Hashes spread evenly, so a share of their range holds that share of the texts.
    chosen = labelled.join(F.broadcast(known), "label").filter(F.pmod("h", F.lit(1 << 31)) * F.col("texts") < float(sample << 31))
    chosen = chosen.groupBy("label", "h").agg(F.first("text").alias("text")).select("text", "label")

    def count(batches):
        """How often each label has each sequence."""
        for batch in in_pieces(batches, 0):
            labels = np.array(batch.column(1).to_pylist(), dtype=object)
            for found, doc in _sequences(*bytes_of(batch.column(0))):
                named = labels[doc]
                for name in set(labels[np.unique(doc)]):
                    own, n = np.unique(found[named == name], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(own.astype(np.int32)), pa.array(n.astype(np.int64))], names=["label", "sequence", "n"])

    counted = chosen.mapInArrow(count, "label string, sequence int, n long")
    texts = {r.label: r.texts for r in known.collect()}
    names = sorted(texts)
    counts = np.full((len(names), 1 << 18), 0.1)
    # At most as many rows as there are labels times sequences.
    for name, rows in counted.groupBy("label", "sequence").agg(F.sum("n").alias("n")).toPandas().groupby("label"):
        counts[names.index(name), rows["sequence"].to_numpy()] += rows["n"].to_numpy()
    shares = np.array([texts[k] for k in names], float)
    return TextModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)), shares / shares.sum())


def identify_languages(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", declared_col: str | None = "lang", host_col: str | None = "source", suffix_col: str | None = None, model: TextModel | None = None, trust: float = 0.2, prior_rows: float = 20.0, least: float = 0.5) -> DataFrame:
    """(doc_id, language, probability, kept) for every row.

    trust: weight of the text's log likelihood, since neighbouring sequences
    repeat each other.  prior_rows: rows' worth of weight that the wider group
    has in a narrower one.  A row is kept if its text has letters and the most
    probable language reaches ``least``.  A text of under three letters, null
    included, has no language and is not kept.  Null or absent declarations,
    hosts and suffixes are no evidence.  Without labelled texts, nothing can
    be told and nothing is kept.
    """
    checkpoint_dir(rows.sparkSession)
    model = model or fit_text_model(rows, text_col, declared_col)
    names = model.languages
    column = lambda c: F.col(f"`{c}`").cast("string") if c else F.lit(None).cast("string")
    plain = rows.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{id_col}`").alias("doc_id"), column(declared_col).alias("declared"), column(host_col).alias("host"), column(suffix_col).alias("suffix"))
    kind = plain.schema["doc_id"].dataType.simpleString()
    if not names:
        return plain.select("doc_id", F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))
    text = [f"t{i}" for i in range(len(names))]
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        for batch in in_pieces(batches, 0):
            logs, n = shared.value.evidence(batch.column(0))
            logs = trust * (logs - logs.max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(n), *[pa.array(x) for x in logs.T]], names=["doc_id", "declared", "host", "suffix", "n", *text])

    seen = plain.mapInArrow(work, f"doc_id {kind}, declared string, host string, suffix string, n long, " + ", ".join(f"{t} double" for t in text)).checkpoint()

    # How the text alone shares each row out among the languages.  A rare label
    # that was put on texts of a common language must not take half of those.
    weights = [F.exp(t) * F.lit(float(p)) for t, p in zip(text, model.shares)]
    whole = sum(weights)
    shares = seen.filter("n > 0").select("declared", "host", "suffix", *[(w / whole).alias(t) for w, t in zip(weights, text)])
    sums = shares.groupBy("declared", "host", "suffix").agg(*[F.sum(t).alias(t) for t in text]).checkpoint()

    def grouped(by: list[str]) -> DataFrame:
        return sums.dropna(subset=by).groupBy(*by).agg(F.array(*[F.sum(t) for t in text]).alias("n_" + by[-1] if by else "n_all"))

    everything = grouped([]).first()[0]
    everything = np.array([x or 0.0 for x in everything]) + 1.0
    overall = F.array(*[F.lit(float(x)) for x in everything / everything.sum()])

    def smoothed(counts, wider):
        """Shares in a group that has prior_rows more rows like the wider one."""
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + prior_rows
        return F.coalesce(F.zip_with(counts, wider, lambda x, p: (x + prior_rows * p) / total), wider)

    host = grouped(["suffix", "host"]).unionByName(grouped(["host"]).join(sums.filter("suffix is null").select("host").distinct(), "host").withColumn("suffix", F.lit(None).cast("string")))
    host = host.select(F.col("suffix").alias("h_suffix"), F.col("host").alias("h_host"), "n_host")
    suffix = grouped(["suffix"]).withColumnRenamed("suffix", "s_suffix")
    declared = grouped(["declared"]).withColumnRenamed("declared", "d_declared")
    groups = sums.select("declared", "host", "suffix").distinct().join(suffix, F.expr("suffix = s_suffix"), "left").join(host, F.expr("host = h_host and suffix <=> h_suffix"), "left").join(declared, F.expr("declared = d_declared"), "left")
    prior = smoothed(F.col("n_host"), smoothed(F.col("n_suffix"), overall))
    # How much more often each language is declared this way than any text is.
    says = F.zip_with(smoothed(F.col("n_declared"), overall), overall, lambda x, p: x / p)
    groups = groups.select(F.col("declared").alias("g_d"), F.col("host").alias("g_h"), F.col("suffix").alias("g_s"), F.zip_with(prior, says, lambda a, b: F.log(a * b)).alias("prior"))

    fused = seen.join(groups, F.expr("declared <=> g_d and host <=> g_h and suffix <=> g_s"), "left").withColumn("logs", F.zip_with(F.array(*text), F.coalesce("prior", F.transform(overall, lambda p: F.log(p))), lambda a, b: a + b))
    best = F.array_max("logs")
    chance = 1 / F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("logs")))
    fused = fused.select("doc_id", "n", F.element_at(F.array(*[F.lit(x) for x in names]), F.array_position("logs", best).cast("int")).alias("language"), chance.alias("probability"))
    told = F.col("n") > 0
    return fused.select("doc_id", F.when(told, F.col("language")).alias("language"), F.when(told, F.col("probability")).otherwise(0.0).alias("probability"), (told & (F.col("probability") >= least)).alias("kept"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """(page_id, text, declared, host, suffix) of HTML pages with their address."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    shown = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), "<[^>]*>", " ")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-zA-Z]+)", 1))
    some = lambda c: F.when(c != "", c)
    return pages.select("page_id", shown.alias("text"), some(declared).alias("declared"), some(host).alias("host"), some(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"))
