"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left and returns those
it keeps, with the columns of the documents table; the last one returns the
packed pieces.  ``run`` writes every stage's result as Parquet under the
session's checkpoint folder, so a stage that fails can start from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.languages import identify_languages
from tidewire.llm.mixing import mix_sources
from tidewire.llm.packing import pack_documents
from tidewire.llm.repeats import remove_repeated_passages
from tidewire.llm.simhash import near_duplicate_groups
from tidewire.session import scratch_dir, ship_package


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Documents with columns named c0, c1, ..., so that no column of the
    caller meets one that a stage adds; and each column's new name."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Numbered columns under their own names again."""
    return docs.select(*[F.col(c).alias(name) for name, c in names.items()])


def with_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Rows are told apart by what the language is told from, since ids may be
    null or repeat.
    """
    rows, c = _numbered(docs)
    rows = rows.withColumn("evidence", F.struct(F.sha2(c["text"], 256).alias("digest"), c["lang"], c["source"]))
    unknown = identify_languages(rows, "evidence", c["text"], c["lang"], c["source"]).filter("not kept").select(F.col("doc_id").alias("evidence")).distinct()
    return _named(rows.join(unknown, "evidence", "left_anti"), c)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row, the one with the least id, of each near-duplicate group.

    Equal texts share a group whatever their ids, so groups are found by text.
    A null id comes after all others.
    """
    rows, c = _numbered(docs)
    rows = rows.withColumn("digest", F.xxhash64(c["text"]))
    groups = near_duplicate_groups(rows, "digest", c["text"]).select(F.col("doc_id").alias("digest"), "component_id").distinct()
    order = F.struct(F.isnull(c["doc_id"]), c["doc_id"], "digest", c["lang"], c["source"])
    first = rows.join(groups, "digest").groupBy("component_id").agg(F.min_by(F.struct(*c.values()), order).alias("first"))
    return _named(first.select("first.*"), c)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur twice."""
    rows, c = _numbered(docs)
    return _named(remove_repeated_passages(rows, c["doc_id"], c["text"]), c).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them."""
    rows, c = _numbered(docs)
    return _named(mix_sources(rows, c["doc_id"], c["text"], c["source"]), c).withColumn("n_chars", F.char_length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("languages", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table in base_dir."""
    ship_package(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
