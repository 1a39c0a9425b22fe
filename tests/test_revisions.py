"""Archive of raw records and changes of closed sessions: restarts, repeated batches and late views."""

import datetime as dt
import os

from pyspark.sql import functions as F

from clickstar.plans.load import fact_views_build
from clickstar.schema import ENVELOPE_SCHEMA
from clickstar.streaming import revisions
from clickstar.streaming.archive import topic_archive
from clickstar.streaming.sessions import SessionStore, process_batch
from tests.compare import rows_of

DAY = 86400


def view(_id, offset, t, device="d", day=0, product="p"):
    """A record made up for the test."""
    value = f'{{"_id":"{_id}","collection":"view_product_detail","device_id":"{device}","product_id":"{product}","time_stamp":{t}}}'
    return (None, value.encode(), "t", 0, offset, dt.datetime.fromtimestamp(day * DAY + 60), 0)


def test_archive_continues_and_feeds_the_load(spark, small, scratch):
    first = topic_archive(spark, small, scratch + "/a").count()
    assert topic_archive(spark, small, scratch + "/a").count() == first == spark.read.parquet(small + "/topic_records.parquet").count()
    assert rows_of(fact_views_build(spark, scratch + "/a")) == rows_of(fact_views_build(spark, small))


def test_late_views_revise_merge_and_withdraw_sessions(spark, scratch):
    batches = [
        [view("a", 10, 1000), view("b", 11, 5000), view("c", 12, 9000, "e")],
        # The gap between the first two sessions closes; an earlier copy moves the view of e.
        [view("m", 13, 2800, day=1), view("n", 14, 3900, day=1), view("c", 2, 20000, "e", day=1)],
        [view("z", 15, 2 * DAY + 5, day=2), view("a", 16, 1000, day=2)],
    ]
    start, got = dt.date(1970, 1, 1), {}
    ends = [None, DAY, 2 * DAY, None]
    for i, rows in enumerate(batches):
        records = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
        for _ in range(2 if i == 1 else 1):  # a repeated batch replaces its own output
            revisions.process_batch(records, i, scratch, start + dt.timedelta(i), ends[i], ends[i + 1], 1800)
    changes = revisions.read_batch_outputs(spark, scratch + "/changes", revisions.CHANGES)
    for r in changes.withColumn("s0", F.unix_seconds("session_start")).withColumn("s1", F.unix_seconds("session_end")).collect():
        got.setdefault(r.batch, set()).add((r.device_id, r.s0, r.s1, r.change, r.n_views))
    assert got == {
        0: {("d", 1000, 1000, "new", 1), ("d", 5000, 5000, "new", 1), ("e", 9000, 9000, "new", 1)},
        1: {("d", 1000, 5000, "revised", 4), ("d", 5000, 5000, "withdrawn", 1), ("e", 9000, 9000, "withdrawn", 1), ("e", 20000, 20000, "new", 1)},
        2: {("d", 2 * DAY + 5, 2 * DAY + 5, "new", 1)},
    }


def test_a_view_from_the_future_closes_no_session(spark, scratch):
    store = SessionStore(spark, scratch)
    columns = "device_id string, product_id string, t long, arrived long"
    process_batch(store, spark.createDataFrame([("d", "p", 1000, 1001), ("e", "p", 4102444800, 1002)], columns), 0, 1800)
    process_batch(store, spark.createDataFrame([("f", "p", 9000, 9001)], columns), 1, 1800)
    assert [(r.device_id, r.status, r.batch) for r in store.emitted().collect()] == [("d", "closed", 1)]
    assert store.sessions().count() == 3


def test_empty_topic_has_no_changes(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(scratch + "/topic_records.parquet")
    assert revisions.stream_device_sessions_revisions(spark, scratch).count() == 0
