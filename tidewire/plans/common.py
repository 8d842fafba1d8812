"""Table loading shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.operators.registry import with_registry_panes
from tidewire.sources.tables import read_named


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "topic_messages")


def subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "subscriptions")


def topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "topics")


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_named(spark, base_dir, "text_lines")


def fleet_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages with each subscription's registry pane length attached."""
    return with_registry_panes(messages(spark, base_dir), subscriptions(spark, base_dir))
