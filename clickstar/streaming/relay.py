"""Relay of the topic's JSON messages to another topic.

A payload is forwarded unchanged when it is UTF-8 text holding exactly one
complete JSON value (any type), optionally surrounded by white space, with no
repeated key in any object.  Keys, headers and partitioning are not kept.
Other payloads go to a reject output and the stream keeps running.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions.parse import as_element, as_member, is_utf8, payload_text
from clickstar.session import new_work_dir
from clickstar.sources.topic import stream_records
from clickstar.streaming.runner import (
    AVAILABLE_NOW,
    read_batch_outputs,
    run_until_caught_up,
    with_trigger,
    write_batch_output,
)

def is_valid_json(value: Column) -> Column:
    """True when the payload is one JSON value without repeated keys: it must parse
    both as an array element and as an object member, so nothing can trail it."""
    text = payload_text(value)
    return F.coalesce(
        value.isNotNull()
        & is_utf8(text)
        & F.try_parse_json(as_element(text)).isNotNull()
        & F.try_parse_json(as_member(text)).isNotNull(),
        F.lit(False),
    )


@dataclass
class KafkaTarget:
    """A Kafka topic (needs the Kafka connector); options as for Spark's Kafka sink."""

    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.select("key", "value").write.format("kafka").options(**dict(self.options)).option(
            "topic", self.topic
        ).save()


@dataclass
class FileTarget:
    """Parquet folders, one per micro-batch, replaced when a batch is replayed."""

    root: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch_output(rows, self.root, batch_id)


def relay_rows(batch: DataFrame) -> DataFrame:
    return batch.select(
        "partition", "offset", F.lit(None).cast("binary").alias("key"), "value",
        is_valid_json(F.col("value")).alias("_valid"),
    )


def start_relay(records: DataFrame, target, rejects, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Relay a record stream: valid payloads to ``target``, others to ``rejects``.

    Each micro-batch is read once and split; with file targets a replayed batch
    overwrites its own folders, so a restart neither loses nor repeats records.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = relay_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            target.write(rows.where(F.col("_valid")).drop("_valid"), batch_id)
            rejects.write(rows.where(~F.col("_valid")).drop("_valid"), batch_id)
        finally:
            rows.unpersist()

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


RELAY_SCHEMA = "partition int, offset long, key binary, value binary"


# Reference result of stream_relay, as DuckDB SQL over the stored tables.
STREAM_RELAY_SQL = (
    "SELECT \"partition\", \"offset\", CAST(NULL AS BLOB) AS key, value FROM topic_records "
    "WHERE try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))"
)


def stream_relay(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Relay the topic into a file target and return the forwarded records."""
    out = out_dir or new_work_dir(spark, "relay")
    query = start_relay(
        stream_records(spark, folder), FileTarget(out + "/forwarded"), FileTarget(out + "/rejected"),
        out + "/checkpoint", AVAILABLE_NOW,
    )
    run_until_caught_up(query)
    return read_batch_outputs(spark, out + "/forwarded", RELAY_SCHEMA).drop("batch")


def relay_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batch_outputs(spark, out_dir + "/rejected", RELAY_SCHEMA).drop("batch")
