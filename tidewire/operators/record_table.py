"""Relayed messages as a typed table.

A message whose whole text is one JSON object is loaded with one column per
known member; any other message, heartbeats excepted, is rejected with its raw
bytes.  Both are written in one pass, to ``status=loaded`` and
``status=rejected`` under one root.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.payload import decode_payload, is_heartbeat
from tidewire.session import ship_package

#: Members of a record and their column types.
MEMBERS = {
    "event": "string",
    "id": "string",
    "seq": "bigint",
    "amount": "double",
    "region": "string",
    "device": "string",
    "t": "bigint",
    "readings": "array<double>",
    "ok": "boolean",
    "type": "string",
    "ref": "string",
    "note": "string",
}
_RECORD = ", ".join(f"`{name}` {kind}" for name, kind in MEMBERS.items())
TABLE = (
    f"subscription string, message_id string, publish_ts timestamp, payload binary, {_RECORD}, status string, batch long"
)


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON number")


def _integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= 20 else float(digits)


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _typed(value, kind: str):
    """The value as its column holds it; null if it has another type."""
    if kind == "string" and isinstance(value, str):
        return value.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")
    if kind == "boolean" and isinstance(value, bool):
        return value
    if kind == "double" and _is_number(value):
        return float(value)
    if kind == "bigint" and isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63:
        return value
    if kind == "array<double>" and isinstance(value, list) and all(map(_is_number, value)):
        return [float(x) for x in value]
    return None


def parse_record(text: str) -> dict | None:
    """Known members of a text that is one JSON object; null for other texts,
    and for objects nested too deeply for the parser."""
    try:
        value = json.loads(text, parse_constant=_refuse, parse_int=_integer)
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, dict):
        return None
    return {name: _typed(value.get(name), kind) for name, kind in MEMBERS.items()}


def _parse_all(texts: pd.Series) -> pd.DataFrame:
    rows = [parse_record(text) for text in texts]
    columns = {name: pd.Series([row and row[name] for row in rows], dtype=object) for name in MEMBERS}
    return pd.DataFrame({"loaded": [row is not None for row in rows], **columns})


def read_record_table(spark: SparkSession, root: str) -> DataFrame:
    """Loaded and rejected messages under ``root``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.read.schema(TABLE).parquet(root)


def load_records(messages: DataFrame, root: str, batch_id: int) -> None:
    """Add each message of ``messages`` that ``root`` does not hold yet.

    A message counts as its earliest delivery has it.  A batch that is loaded
    again replaces itself."""
    spark = messages.sparkSession
    ship_package(spark)
    parsed = F.pandas_udf(_parse_all, f"loaded boolean, {_RECORD}")
    first = F.min(F.struct("arrival_ts", "payload", "publish_ts")).alias("first")
    known = read_record_table(spark, root).filter(F.col("batch") != batch_id).select("subscription", "message_id")
    (
        messages.groupBy("subscription", "message_id")
        .agg(first)
        .select("subscription", "message_id", "first.publish_ts", "first.payload")
        .filter(~is_heartbeat("payload"))
        .join(known, ["subscription", "message_id"], "left_anti")
        .withColumn("record", parsed(decode_payload("payload")))
        .select(
            "subscription",
            "message_id",
            "publish_ts",
            F.when(~F.col("record.loaded"), F.col("payload")).alias("payload"),
            *[F.col(f"record.{name}") for name in MEMBERS],
            F.when(F.col("record.loaded"), "loaded").otherwise("rejected").alias("status"),
            F.lit(batch_id).cast("long").alias("batch"),
        )
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("status", "batch")
        .parquet(root)
    )
