"""Debug taps: every raw payload as text, or every record parsed into the 21
event fields, before any filter or de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions.parse import parse_records, payload_text
from clickstar.plans.views_sql import with_views
from clickstar.schema import EVENT_FIELDS
from clickstar.session import new_work_dir
from clickstar.sources.topic import stream_records
from clickstar.streaming.runner import AVAILABLE_NOW, read_batch_outputs, run_until_caught_up, with_trigger, write_batch_output


def raw_payloads(records: DataFrame) -> DataFrame:
    """One row per record: partition, offset and the payload as text."""
    return records.select("partition", "offset", payload_text(F.col("value")).alias("value"))


def parsed_payloads(records: DataFrame) -> DataFrame:
    """One row per record: partition, offset and the 21 parsed event fields."""
    return parse_records(records)


def start_tap(
    rows: DataFrame, checkpoint: str, trigger: str | None = None, shown: int = 20, keep: str | None = None
) -> StreamingQuery:
    """Print the first rows of every micro-batch to the console, untruncated, and keep
    all rows in the folder ``keep`` if one is given.  Only the printed rows reach the driver."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.show(shown, truncate=False)
        if keep:
            write_batch_output(batch, keep, batch_id)

    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def _tap(spark: SparkSession, rows: DataFrame, purpose: str, out_dir: str | None) -> DataFrame:
    """Show everything available and read back what was shown and kept."""
    out = out_dir or new_work_dir(spark, purpose)
    run_until_caught_up(start_tap(rows, out + "/checkpoint", AVAILABLE_NOW, keep=out + "/rows"))
    return read_batch_outputs(spark, out + "/rows", rows.schema).drop("batch")


def tap_raw(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream every raw payload of the topic as text, and return what the tap saw."""
    return _tap(spark, raw_payloads(stream_records(spark, folder)), "tap-raw", out_dir)


# Reference result of tap_parsed, as DuckDB SQL over the stored tables.
TAP_PARSED_SQL = with_views('SELECT "partition", "offset", ' + ", ".join(EVENT_FIELDS) + " FROM parsed")


def tap_parsed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream every topic record parsed into the event fields, and return what the tap saw."""
    return _tap(spark, parsed_payloads(stream_records(spark, folder)), "tap-parsed", out_dir)
