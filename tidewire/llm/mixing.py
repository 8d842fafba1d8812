"""Mixing sources to target weights.

Each source gets a share of the words by its weight.  A source may be repeated
up to ``max_epochs`` times; what a small source can't fill goes to the others
by weight.

Documents of a source are taken in the order of a random-looking key, a hash
of their id and text, so that reruns agree and a cut source is a fair sample.
Word counts are summed in slices of the key's range, and running sums over the
slices find the one in which the source's budget ends.  Only that slice is
sorted, to find the document and word at which to cut.  All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.words import GAP, WORD
from tidewire.session import checkpoint_dir

#: A source's keys are cut into so many ranges.
SLICES = 1024
#: Tables of sources up to this many rows are sent to all executors.
_SMALL = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Every row's source and key."""
    return docs.withColumns({"_source": F.col(f"`{source_col}`"), "_key": F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), F.lit("mix"))})


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows joined to the one row of their source."""
    small = F.broadcast(sources) if sources.limit(_SMALL + 1).count() <= _SMALL else sources
    return rows.join(small, F.expr("_source <=> source"), "left")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in order, null last, take the weights in turn.  A share grows
    with its weight until it meets ``max_epochs`` times the source; the level
    at which all shares add up to the total follows from running sums over
    the sources in the order in which they fill up.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn("most", (F.col("source_size") * max_epochs).cast("double"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mixing_plan(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row for each source: how often it is taken whole (``epochs``), and
    up to which key (``cut_key``), of whose document the first ``cut_words``
    words are taken, it is taken once more.  sizes: (_source, _key, size)."""
    width = 2**64 // SLICES
    piece = F.floor(F.col("_key") / F.lit(width)).alias("slice")
    sums = sizes.groupBy(F.col("_source").alias("source"), piece).agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    plan = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0))).withColumn("rest", budget - F.col("epochs") * F.col("source_size")).checkpoint()

    before = F.sum("words").over(Window.partitionBy("source").orderBy("slice")) - F.col("words")
    other = plan.select(F.col("source").alias("s"), "rest")
    cut = sums.withColumn("before", before).join(other, F.expr("source <=> s")).filter("before < rest and rest <= before + words").select("source", "slice", "before", "rest")
    inside = _with_source(sizes.withColumn("slice_of", piece), cut).filter("slice_of = slice")
    order = Window.partitionBy("_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = inside.withColumn("until", F.col("before") + F.sum("size").over(order)).filter("until >= rest")
    first = ends.groupBy(F.col("_source").alias("s")).agg(F.min("_key").alias("cut_key"), F.min_by(F.col("rest") - F.col("until") + F.col("size"), F.struct("_key", "until")).alias("cut_words"))
    return plan.join(first, F.expr("source <=> s"), "left").drop("s").checkpoint()


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    rows = _keyed(docs, id_col, text_col, source_col)
    return rows.select(F.col(f"`{id_col}`").alias("doc_id"), "_source", "_key", word_count(F.col(f"`{text_col}`")).alias("size")).checkpoint()


def mixing_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row.

    size: the text's words, none for null.  taken: the words that the mix
    takes of it, repeats counted, never over ``max_epochs`` times its size.
    A source's taken words add up to its target, rounded.  A null source is a
    source like others.  Rows with the same id and text share one key: if the
    budget ends there, each of them is cut at the same word.
    """
    rows = _sized(docs, id_col, text_col, source_col)
    once_more = F.when(F.col("_key") < F.col("cut_key"), F.col("size")).when(F.col("_key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0)
    taken = F.col("epochs") * F.col("size") + F.coalesce(once_more, F.lit(0))
    return _with_source(rows, mixing_plan(rows, weights, max_epochs)).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as
    often as it is taken.  The document at which a source's budget ends comes
    once with its first words only.  Texts without words take no part."""
    plan = mixing_plan(_sized(docs, id_col, text_col, source_col), weights, max_epochs)
    plan = plan.select("source", F.struct("epochs", "cut_key", "cut_words").alias("_plan")).withColumnRenamed("source", "_name")
    small = F.broadcast(plan) if plan.limit(_SMALL + 1).count() <= _SMALL else plan
    text = F.col(f"`{text_col}`")
    rows = _keyed(docs, id_col, text_col, source_col).filter(text.rlike(WORD)).join(small, F.expr("_source <=> _name"))
    more = F.coalesce(F.col("_key") <= F.col("_plan.cut_key"), F.lit(False)).cast("int")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_plan.epochs").cast("int") + more)))
    # Copy 0 stands for none, so that a sequence is never empty.
    rows = rows.filter("_copy > 0")
    last = (F.col("_copy") > F.col("_plan.epochs")) & (F.col("_key") == F.col("_plan.cut_key"))
    parts = F.regexp_extract_all(text, F.lit(f"{GAP[:-1]}*{WORD}"), F.lit(0))
    begin = F.array_join(F.slice(parts, F.lit(1), F.greatest(F.col("_plan.cut_words").cast("int"), F.lit(0))), "")
    return rows.withColumn(text_col, F.when(last, begin).otherwise(text)).select(*[f"`{c}`" for c in docs.columns])
