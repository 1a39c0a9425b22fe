"""Streaming device sessions, emitted as they close and revised when late views arrive.

The stream keeps every event id once (state store), and each micro-batch
hands its new views to :func:`update_sessions`:

1. the stored sessions within ``gap_s`` of a new view of their device are the
   affected ones - no other session can change, since sessions stay more than
   ``gap_s`` apart;
2. the views of the affected sessions (read from the view store, partitioned
   by event day so only the days involved are read) plus the new views are
   sessionised again;
3. the affected sessions are replaced by the recomputed ones.

Sessions are stored partitioned by the day they end.  A session a new view can
touch ends at most ``gap_s`` before that view, so a batch reads and rewrites
only the days from its earliest view (or the previous event-time high mark)
on, never the whole history.  A session closes once the greatest event time
seen passes its end by more than ``gap_s``; a view dated after its arrival counts
with its broker time there, so a wrong clock closes nothing.  Each batch emits the sessions that
closed in it, and the closed sessions a late view changed, as revisions.

Matching views and sessions by device and time is an equi-join on (device,
day) plus the time condition, so a device's history is never gathered in one
task.  Every batch writes to folders named by its batch id, so a replayed batch
replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions import epochs
from clickstar.operators import sessions as ops
from clickstar.plans.sessions import session_ctes
from clickstar.plans.views_sql import with_views
from clickstar.session import new_work_dir
from clickstar.sinks import files
from clickstar.sources.topic import stream_records
from clickstar.streaming.feeds import unique_views
from clickstar.streaming.runner import (
    AVAILABLE_NOW,
    batch_dir,
    committed_batch_dirs,
    run_until_caught_up,
    with_trigger,
)

DAY = 86400
VIEW_STORE_SCHEMA = "device_id string, product_id string, t long, day long, batch long"
SESSION_SCHEMA = "device_id string, session_start timestamp, session_end timestamp, n_views long, n_products long"


def _day(t):
    return F.floor(t / F.lit(DAY)).cast("long")


def _span_days(lo, hi):
    return F.explode(F.sequence(_day(lo), _day(hi)))


def _epoch_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "device_id",
        F.unix_seconds("session_start").alias("s0"),
        F.unix_seconds("session_end").alias("s1"),
    )


def affected_sessions(current: DataFrame, new_views: DataFrame, gap_s: int) -> DataFrame:
    """Stored sessions (device_id, s0, s1) within ``gap_s`` of a new view of their device."""
    cur = _epoch_sessions(current).withColumn(
        "_day", _span_days(F.col("s0") - F.lit(gap_s), F.col("s1") + F.lit(gap_s))
    )
    new = new_views.select("device_id", "t", _day(F.col("t")).alias("_day"))
    cond = (
        (cur["device_id"] == new["device_id"]) & (cur["_day"] == new["_day"])
        & (new["t"] >= cur["s0"] - F.lit(gap_s)) & (new["t"] <= cur["s1"] + F.lit(gap_s))
    )
    return cur.join(new, cond, "left_semi").select("device_id", "s0", "s1").distinct()


def views_of(stored_views: DataFrame, spans: DataFrame) -> DataFrame:
    """Stored views (device_id, product_id, t, day) inside the (device_id, s0, s1) spans."""
    s = spans.withColumn("day", _span_days(F.col("s0"), F.col("s1")))
    cond = (
        (stored_views["device_id"] == s["device_id"]) & (stored_views["day"] == s["day"])
        & (stored_views["t"] >= s["s0"]) & (stored_views["t"] <= s["s1"])
    )
    return stored_views.join(s, cond, "left_semi").select("device_id", "product_id", "t")


def update_sessions(
    current: DataFrame | None, stored_views: DataFrame | None, new_views: DataFrame, gap_s: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(sessions after the batch, sessions it created or changed, the stored
    sessions those replaced as (device_id, s0, s1)) over the sessions given."""
    if current is None or stored_views is None:
        fresh = ops.sessions(ops.assign_sessions(new_views, gap_s))
        return fresh, fresh, new_views.sparkSession.createDataFrame([], "device_id string, s0 long, s1 long")
    affected = affected_sessions(current, new_views, gap_s)
    region = views_of(stored_views, affected).unionByName(new_views.select("device_id", "product_id", "t"))
    revised = ops.sessions(ops.assign_sessions(region, gap_s))
    kept = _epoch_sessions(current).join(affected, ["device_id", "s0", "s1"], "left_anti").select("device_id", "s0")
    unchanged = current.withColumn("s0", F.unix_seconds("session_start")).join(kept, ["device_id", "s0"], "left_semi").drop("s0")
    return unchanged.unionByName(revised), revised, affected


class SessionStore:
    """Views, sessions by end day, emitted sessions and the event-time high mark
    of one streaming sessioniser, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _versions(self, folder: str, before: int) -> list[tuple[int, str]]:
        return sorted(
            (int(d.rsplit("=", 1)[1]), d) for d in committed_batch_dirs(self.spark, folder)
            if int(d.rsplit("=", 1)[1]) < before
        )

    def session_days(self) -> list[int]:
        return sorted(int(d.split("=", 1)[1]) for d in files.list_dirs(self.spark, f"{self.root}/sessions") if d.startswith("end_day="))

    def sessions(self, before: int | None = None, from_day: int | None = None) -> DataFrame | None:
        """The newest version of every end-day partition (from ``from_day`` on)."""
        before = 2**62 if before is None else before
        paths = []
        for day in self.session_days():
            if from_day is not None and day < from_day:
                continue
            versions = self._versions(f"{self.root}/sessions/end_day={day}", before)
            if versions:
                paths.append(versions[-1][1])
        if not paths:
            return None
        return self.spark.read.schema(SESSION_SCHEMA).parquet(*paths)

    def high_mark(self, before: int) -> int | None:
        versions = self._versions(f"{self.root}/progress", before)
        if not versions:
            return None
        return self.spark.read.parquet(versions[-1][1]).first()["max_t"]

    def views(self, before: int) -> DataFrame | None:
        root = f"{self.root}/views"
        if not files.exists(self.spark, root):
            return None
        stored = self.spark.read.schema(VIEW_STORE_SCHEMA).parquet(root)
        return stored.where(F.col("batch") < F.lit(before))

    def write_views(self, batch_id: int, new_views: DataFrame) -> None:
        (
            new_views.withColumn("day", _day(F.col("t"))).withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch").parquet(f"{self.root}/views")
        )

    def write_sessions(self, batch_id: int, table: DataFrame, days: list[int]) -> None:
        """A new version of each end-day partition in ``days`` (empty ones too)."""
        dated = table.withColumn("_end_day", _day(F.unix_seconds("session_end")))
        for day in days:
            dated.where(F.col("_end_day") == F.lit(day)).drop("_end_day").write.mode("overwrite").parquet(
                batch_dir(f"{self.root}/sessions/end_day={day}", batch_id)
            )

    def write_progress(self, batch_id: int, emitted: DataFrame, max_t: int) -> None:
        emitted.write.mode("overwrite").parquet(batch_dir(f"{self.root}/emitted", batch_id))
        self.spark.createDataFrame([(max_t,)], "max_t long").write.mode("overwrite").parquet(
            batch_dir(f"{self.root}/progress", batch_id)
        )

    def emitted(self) -> DataFrame:
        dirs = committed_batch_dirs(self.spark, f"{self.root}/emitted")
        if not dirs:
            return self.spark.createDataFrame([], SESSION_SCHEMA + ", status string, batch long")
        return self.spark.read.option("basePath", f"{self.root}/emitted").parquet(*dirs)


def process_batch(store: SessionStore, new: DataFrame, batch_id: int, gap_s: int) -> None:
    """Fold one micro-batch of views (device_id, product_id, t and, if known, the broker time ``arrived``) into ``store``."""
    seen = F.least("t", "arrived") if "arrived" in new.columns else F.col("t")
    bounds = new.agg(F.min("t").alias("lo"), F.max(seen).alias("hi")).first()
    new = new.drop("arrived")
    if bounds["lo"] is None:
        return
    previous_mark = store.high_mark(before=batch_id)
    mark = bounds["hi"] if previous_mark is None else max(previous_mark, bounds["hi"])
    earliest = bounds["lo"] if previous_mark is None else min(bounds["lo"], previous_mark)
    from_day = (earliest - gap_s) // DAY
    current = store.sessions(before=batch_id, from_day=from_day)
    table, revised, replaced = update_sessions(current, store.views(before=batch_id), new, gap_s)
    table = table.persist()
    try:
        read_days = [d for d in store.session_days() if d >= from_day]
        new_days = [r[0] for r in table.select(_day(F.unix_seconds("session_end")).alias("d")).distinct().collect()]
        closed = F.unix_seconds("session_end") + F.lit(gap_s) < F.lit(mark)
        was_closed = (
            F.col("s1") + F.lit(gap_s) < F.lit(previous_mark) if previous_mark is not None else F.lit(False)
        )
        reopened = replaced.where(was_closed).select("device_id", "s0", "s1")
        # Every closed session the batch created or changed is emitted: as a
        # revision when it replaces a session that had already closed.
        revised_closed = revised.where(closed)
        is_revision = revised_closed.alias("r").join(
            reopened.alias("o"),
            (F.col("r.device_id") == F.col("o.device_id"))
            & (F.col("o.s0") >= F.unix_seconds("r.session_start"))
            & (F.col("o.s1") <= F.unix_seconds("r.session_end")),
            "left_semi",
        ).select("device_id", "session_start", F.lit("revised").alias("status"))
        revised_emitted = revised_closed.join(is_revision, ["device_id", "session_start"], "left").withColumn(
            "status", F.coalesce(F.col("status"), F.lit("closed"))
        )
        # Unchanged sessions that closed because event time moved past them.
        newly_closed = table.where(closed)
        if previous_mark is not None:
            newly_closed = newly_closed.where(F.unix_seconds("session_end") + F.lit(gap_s) >= F.lit(previous_mark))
        emitted = newly_closed.join(
            revised_closed.select("device_id", "session_start"), ["device_id", "session_start"], "left_anti"
        ).withColumn("status", F.lit("closed")).unionByName(revised_emitted)
        store.write_views(batch_id, new)
        store.write_sessions(batch_id, table, sorted(set(read_days) | set(new_days)))
        store.write_progress(batch_id, emitted, mark)
    finally:
        table.unpersist()


def start_device_sessions(
    records: DataFrame, store: SessionStore, checkpoint: str, gap_s: int = 1800, trigger: str | None = None
) -> StreamingQuery:
    """Sessionise the views of a record stream into ``store``."""
    views = unique_views(records, fields=["device_id", "product_id", "time_stamp"], keep=("timestamp",))
    timed = views.where(F.col("device_id").isNotNull() & epochs.usable(F.col("time_stamp"))).select(
        "device_id", "product_id", F.col("time_stamp").alias("t"), F.unix_seconds("timestamp").alias("arrived")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.persist()
        try:
            process_batch(store, new, batch_id, gap_s)
        finally:
            new.unpersist()

    writer = timed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


# Reference result of stream_device_sessions over one topic file, as DuckDB SQL.
STREAM_DEVICE_SESSIONS_SQL = with_views(
    "SELECT device_id, make_timestamptz(t0 * 1000000) AS session_start, make_timestamptz(t1 * 1000000) AS session_end, "
    "n_views, n_products FROM session_rows",
    *session_ctes("batch_views"),
)


def stream_device_sessions(
    spark: SparkSession, folder: str, gap_s: int = 1800, out_dir: str | None = None,
    max_files_per_trigger: int | None = None, name: str = "topic_records",
) -> DataFrame:
    """Sessionise the topic as a stream, catching up once, and return the final sessions."""
    out = out_dir or new_work_dir(spark, "stream-sessions")
    store = SessionStore(spark, out + "/store")
    records = stream_records(spark, folder, name=name, max_files_per_trigger=max_files_per_trigger)
    run_until_caught_up(start_device_sessions(records, store, out + "/checkpoint", gap_s, AVAILABLE_NOW))
    final = store.sessions()
    if final is None:
        return spark.createDataFrame([], SESSION_SCHEMA)
    return final.select("device_id", "session_start", "session_end", "n_views", "n_products")
