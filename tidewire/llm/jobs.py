"""The operators as jobs over tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import chat, collocations, exact_copies, html_text, languages, mixing, packing, prefix_trie, quality, repeats, simhash, token_counts, topk
from tidewire.llm.words import GAP
from tidewire.session import ship_package


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing passages of 35 words or more that occur twice leaves of
    each document: word counts and a digest of the kept words."""
    kept = repeats.remove_repeated_passages(_table(spark, base_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", GAP, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return quality.judge_quality(_table(spark, base_dir, "documents")).drop("lang", "source")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mixing_counts(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and masked text of each conversation, read back from its
    formatted form, as counts and digests."""
    ship_package(turns.sparkSession)
    formatted = chat.format_conversations(turns)
    said = F.transform(F.arrays_zip("roles", "texts"), lambda x: F.concat(x["roles"], F.lit("\n"), x["texts"], F.lit("\n")))
    back = chat.read_back(formatted.withColumn("conv_id", F.struct("conv_id", F.char_length("text").cast("long").alias("chars"))))
    return back.select("conv_id.conv_id", F.size("texts").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("conv_id.chars").alias("formatted_chars"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    return languages.identify_languages(_table(spark, base_dir, "documents"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup and address."""
    pages = languages.page_evidence(_table(spark, base_dir, "pages"))
    return languages.identify_languages(pages, "page_id", "text", "declared", "host", "suffix").withColumnRenamed("doc_id", "page_id")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner
    products, components taken as whole 256ths."""
    whole = lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double"))
    rows = _table(spark, base_dir, "embeddings").select("vec_id", F.transform(F.col("embedding").cast("array<double>"), whole).alias("embedding"))
    return topk.top_products(rows, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's 2000 phrases whose words keep together most."""
    return collocations.mine_collocations(_table(spark, base_dir, "documents"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside, and which row stays."""
    return exact_copies.exact_copies(_table(spark, base_dir, "documents"))


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The tree of what conversations have in common from their first turn on."""
    ship_package(conversations.sparkSession)
    return prefix_trie.prefix_trie(conversations).withColumnRenamed("saved_bytes", "saved_tokens")
