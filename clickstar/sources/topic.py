"""Topic records as a batch or a stream.

Records carry the columns of a message-topic source (see
:data:`clickstar.schema.ENVELOPE_SCHEMA`).  They come either from Kafka, with
any source option forwarded as given, or from Parquet files of the same
envelope, which stand in for a topic in backfills and tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.schema import ENVELOPE_SCHEMA
from clickstar.session import new_work_dir, use_small_splits
from clickstar.sinks import files
from clickstar.sources.tables import table_path

TOPIC_TABLE = "topic_records"


def read_records(spark: SparkSession, folder: str, name: str = TOPIC_TABLE) -> DataFrame:
    """All records of a Parquet topic table, as one batch."""
    use_small_splits(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, name))


def stream_records(
    spark: SparkSession,
    folder: str,
    name: str = TOPIC_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of Parquet topic files as a stream.

    Every file in ``folder`` whose name matches ``name`` (a glob, so
    ``"topic_records*.parquet"`` follows a growing set of files) is read once, in
    order of modification time.  A table that is itself a folder, as Spark writes
    it, is read with all its files, whatever their names.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if any(ch in name for ch in "*?["):
        return reader.option("pathGlobFilter", name).parquet(folder)
    table = table_path(folder, name)
    if files.is_dir(spark, table):
        return reader.option("recursiveFileLookup", "true").parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Records of a Kafka topic as one batch (needs the Kafka connector)."""
    return spark.read.format("kafka").options(**dict(options)).load()


def stream_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Records of a Kafka topic as a stream.

    ``options`` are passed through unchanged: servers, subscription, starting
    offsets, data-loss policy, security settings and rate limits such as
    ``maxOffsetsPerTrigger``.
    """
    return spark.readStream.format("kafka").options(**dict(options)).load()


def spread(records: DataFrame) -> DataFrame:
    """Records of a batch, spread over the session's cores when the input has
    fewer splits than cores (a small topic file with one row group is read by one
    task).  Inputs with enough splits, as every large one has, are returned as
    they are, so no shuffle is added where the scan is already parallel."""
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if records.isStreaming or records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def by_broker_day(records: DataFrame) -> list[tuple[dt.date, str]]:
    """Write records to one folder per UTC date of their broker timestamp; returns dates and folders in order."""
    spark, root = records.sparkSession, new_work_dir(records.sparkSession, "topic-days")
    dated = records.withColumn("_day", F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int")))
    dated.hint("rebalance", "_day").write.partitionBy("_day").parquet(root)
    days = sorted(r["_day"] for r in spark.read.parquet(root).select("_day").distinct().collect()) if not dated.isEmpty() else []
    return [(day, f"{root}/_day={day}") for day in days]
