"""The changes of closed device sessions, batch by batch.

Downstream tables that copy closed sessions apply these changes in order: late
views extend, merge or split sessions that had already closed.

Views and sessions are stored as logs, one folder per micro-batch, which a repeated
batch replaces.  A batch reads back only the sessions that can change: those near a view it
brings and those still open before it.  Event times are stored as numbers, so that Parquet
skips the row groups of older days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions import epochs
from clickstar.operators import sessions as ops
from clickstar.operators.events import batch_views
from clickstar.plans import views_sql as sql
from clickstar.plans.views_sql import with_views
from clickstar.session import materialize, new_work_dir
from clickstar.sources.topic import read_records
from clickstar.streaming.runner import (
    AVAILABLE_NOW,
    arriving_by_day,
    batch_dir,
    latest_per_key,
    read_batch_outputs,
    run_until_caught_up,
    with_trigger,
    write_batch_output,
)
from clickstar.streaming.sessions import affected_sessions, views_of

VIEW_COLUMNS = ["_id", "partition", "offset", "device_id", "product_id", "t"]
VIEW_LOG = "_id string, partition int, offset long, device_id string, product_id string, t long, beaten boolean"
SESSION = ["device_id", "s0", "s1"]
SESSION_LOG = "device_id string, s0 long, s1 long, n_views long, n_products long"
CHANGES = (
    "batch_date date, device_id string, session_start timestamp, change string, "
    "session_end timestamp, n_views long, n_products long"
)


def winners(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Arrived views that are now the first copy of their id, and the stored copies they replace (``beaten``)."""
    a, s = ([F.col(f"{side}.{c}") for c in VIEW_COLUMNS] for side in "as")
    met = arrived.alias("a").join(stored.alias("s"), F.col("a._id").eqNullSafe(F.col("s._id")), "left")
    first = F.col("s.offset").isNull() | (F.struct("a.partition", "a.offset") < F.struct("s.partition", "s.offset"))
    both = F.array(F.struct(*a, F.lit(False).alias("beaten")), F.struct(*s, F.lit(True).alias("beaten")))
    return met.where(first).select(F.inline(both)).where(F.col("offset").isNotNull())


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Differences between two sets of closed sessions, by device and start."""
    values = F.struct("s1", "n_views", "n_products")
    old = before.select("device_id", "s0", values.alias("old"))
    new = after.select("device_id", "s0", values.alias("new"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn").otherwise("revised")
    differing = old.join(new, ["device_id", "s0"], "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select("device_id", "s0", change.alias("change"), F.coalesce("new", "old").alias("r")).select(
        "device_id", F.timestamp_seconds("s0").alias("session_start"), "change",
        F.timestamp_seconds("r.s1").alias("session_end"), "r.n_views", "r.n_products",
    )


def process_batch(
    records: DataFrame, batch_id: int, root: str, day: dt.date, closed_before: int | None, closed_now: int | None, gap_s: int
) -> None:
    """Fold the records of one date into the logs under ``root`` and write the changes they cause.

    Sessions were closed when their end plus ``gap_s`` was before ``closed_before`` (None: no batch
    yet), and are now when it is before ``closed_now`` (None: all are)."""
    spark = records.sparkSession

    def earlier(name: str, schema: str) -> DataFrame:
        return read_batch_outputs(spark, f"{root}/{name}", schema).where(F.col("batch") < batch_id)

    stored = earlier("views", VIEW_LOG)
    kept = stored.where("NOT beaten").join(stored.where("beaten"), ["partition", "offset"], "left_anti")
    arrived = batch_views(records, fields=["device_id", "product_id", "time_stamp"]).withColumnRenamed("time_stamp", "t")
    write_batch_output(winners(kept, arrived), f"{root}/views", batch_id)
    timed = F.col("device_id").isNotNull() & epochs.usable(F.col("t"))
    moved = spark.read.schema(VIEW_LOG).parquet(batch_dir(f"{root}/views", batch_id)).where(timed)

    first = moved.agg(F.min("t")).first()[0]
    horizon = min((t for t in (first, closed_before) if t is not None), default=0) - gap_s
    # The newest version of each session; one without views has been withdrawn.
    known = latest_per_key(earlier("sessions", SESSION_LOG).where(F.col("s1") >= horizon), SESSION).where("n_views > 0")
    known = materialize(known)
    spans = known.select("device_id", F.timestamp_seconds("s0").alias("session_start"), F.timestamp_seconds("s1").alias("session_end"))
    affected = materialize(affected_sessions(spans, moved, gap_s))
    since = affected.agg(F.min("s0")).first()[0]
    old_views = kept.where(timed & (F.col("t") >= F.lit(since))).join(moved.where("beaten"), ["partition", "offset"], "left_anti")
    old_views = views_of(old_views.withColumn("day", F.floor(F.col("t") / epochs.SECONDS_PER_DAY)), affected)
    views = old_views.unionByName(moved.where("NOT beaten").select("device_id", "product_id", "t"))
    formed = ops.sessions(ops.assign_sessions(views, gap_s)).select(
        "device_id", F.unix_seconds("session_start").alias("s0"), F.unix_seconds("session_end").alias("s1"), "n_views", "n_products"
    )
    formed = materialize(formed)
    gone = affected.join(formed, SESSION, "left_anti").select(*SESSION, F.lit(0).alias("n_views"), F.lit(0).alias("n_products"))
    write_batch_output(formed.unionByName(gone), f"{root}/sessions", batch_id)

    after = known.join(affected, SESSION, "left_anti").unionByName(formed)
    was_closed = F.lit(False) if closed_before is None else F.col("s1") + gap_s < closed_before
    is_closed = F.lit(True) if closed_now is None else F.col("s1") + gap_s < closed_now
    changes = session_changes(known.where(was_closed), after.where(is_closed))
    write_batch_output(changes.select(F.lit(day).alias("batch_date"), "*"), f"{root}/changes", batch_id)


def start_session_changes(
    records: DataFrame, root: str, day: dt.date, closed_before: int | None, closed_now: int | None, gap_s: int = 1800
) -> StreamingQuery:
    """Process the records that a stream holds beyond the last run, as the batch of one date."""
    writer = records.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, root, day, closed_before, closed_now, gap_s)
    )
    return with_trigger(writer, AVAILABLE_NOW).start()


# Reference result of stream_device_sessions_revisions, as DuckDB SQL over the stored tables:
# the sessions of all records up to each date, compared with those of the date before.
STREAM_DEVICE_SESSIONS_REVISIONS_SQL = with_views(
    "SELECT d.day AS batch_date, coalesce(n.device_id, o.device_id) AS device_id, make_timestamptz(coalesce(n.t0, o.t0) * 1000000) AS session_start, "
    "CASE WHEN o.t0 IS NULL THEN 'new' WHEN n.t0 IS NULL THEN 'withdrawn' ELSE 'revised' END AS change, "
    "make_timestamptz(coalesce(n.t1, o.t1) * 1000000) AS session_end, coalesce(n.n_views, o.n_views) AS n_views, coalesce(n.n_products, o.n_products) AS n_products "
    "FROM closed n FULL JOIN (SELECT * REPLACE (nr + 1 AS nr) FROM closed WHERE nr < (SELECT max(nr) FROM dates)) o "
    "ON n.nr = o.nr AND n.device_id = o.device_id AND n.t0 = o.t0 JOIN dates d ON d.nr = coalesce(n.nr, o.nr) "
    "WHERE (n.t1, n.n_views, n.n_products) IS DISTINCT FROM (o.t1, o.n_views, o.n_products)",
    "dated AS (SELECT *, DATE '1970-01-01' + CAST(epoch_us(broker_time) // 86400000000 AS INTEGER) AS arrived FROM parsed)",
    "dates AS (SELECT arrived AS day, row_number() OVER (ORDER BY arrived) AS nr FROM (SELECT DISTINCT arrived FROM dated))",
    "known AS (SELECT nr, day, v.* FROM dates JOIN dated v ON v.arrived <= day AND collection = 'view_product_detail' "
    'QUALIFY row_number() OVER (PARTITION BY nr, _id ORDER BY "partition", "offset") = 1)',
    "opened AS (SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM known "
    f"WHERE device_id IS NOT NULL AND {sql.usable()} WINDOW w AS (PARTITION BY nr, device_id ORDER BY time_stamp))",
    "numbered AS (SELECT *, sum(opens) OVER (PARTITION BY nr, device_id ORDER BY time_stamp, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM opened)",
    "closed AS (SELECT nr, device_id, min(time_stamp) AS t0, max(time_stamp) AS t1, count(*) AS n_views, count(DISTINCT product_id) AS n_products "
    "FROM numbered GROUP BY nr, day, device_id, session "
    "HAVING max(time_stamp) + 1800 < (day - DATE '1970-01-01' + 1) * 86400 OR nr = (SELECT max(nr) FROM dates))",
)


def stream_device_sessions_revisions(spark: SparkSession, folder: str, gap_s: int = 1800, out_dir: str | None = None) -> DataFrame:
    """Every change of the closed sessions while the topic arrives date by date; after the last date all are closed.

    Applied in the order of the dates, the changes leave the sessions of ``device_sessions``."""
    out = out_dir or new_work_dir(spark, "session-changes")
    records = read_records(spark, folder)
    last = records.agg(F.max(epochs.utc_date(F.unix_seconds("timestamp")))).first()[0]
    before = None
    for day, arrived in arriving_by_day(records, f"{out}/topic"):
        midnight = (day - dt.date(1970, 1, 1)).days * epochs.SECONDS_PER_DAY + epochs.SECONDS_PER_DAY
        now = None if day == last else midnight
        run_until_caught_up(start_session_changes(arrived, out, day, before, now, gap_s))
        before = now
    return read_batch_outputs(spark, f"{out}/changes", CHANGES).drop("batch")
