"""A lasting archive of every raw record of the topic.

A broker deletes its records after some days.  The archive keeps them as they
came, in one folder per UTC date of their broker timestamp, so that a load can be
repeated from it: it has the layout of a topic table, which every job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions import epochs
from clickstar.session import new_work_dir
from clickstar.sources.tables import table_path
from clickstar.sources.topic import TOPIC_TABLE, read_records, stream_records
from clickstar.streaming.runner import AVAILABLE_NOW, run_until_caught_up, with_trigger


def start_archive(records: DataFrame, archive: str, trigger: str | None = None) -> StreamingQuery:
    """Add every record of a stream to the archive folder, exactly once.

    The file sink lists the files of each micro-batch as it commits, so a repeated batch
    adds nothing.  A late record joins the folder of its own date."""
    dated = records.withColumn("archive_date", epochs.utc_date(F.unix_seconds("timestamp")))
    writer = dated.writeStream.format("parquet").partitionBy("archive_date").option("checkpointLocation", f"{archive}/checkpoint")
    return with_trigger(writer, trigger).start(table_path(archive, TOPIC_TABLE))


# Reference result of topic_archive, as DuckDB SQL over the stored tables.
TOPIC_ARCHIVE_SQL = (
    'SELECT topic, "partition", "offset", key, value, "timestamp", timestampType, '
    "DATE '1970-01-01' + CAST(epoch_us(\"timestamp\") // 86400000000 AS INTEGER) AS archive_date FROM topic_records"
)


def topic_archive(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive what the topic holds beyond the last run on the same archive, and return the whole archive."""
    archive = archive or new_work_dir(spark, "archive")
    run_until_caught_up(start_archive(stream_records(spark, folder), archive, AVAILABLE_NOW))
    return read_records(spark, archive).select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "archive_date")
