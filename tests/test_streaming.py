"""Streaming jobs over a topic split into several files, one per micro-batch."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickstar.plans import load
from clickstar.sources.tables import read_table
from clickstar.streaming import relay
from clickstar.operators.events import views
from clickstar.operators.facts import fact_rows
from tests.compare import rows_of

LOAD_TS = "2026-06-01 00:00:00"


def _split_topic(src_folder: str, dest: str, parts: int = 4) -> str:
    """Copy the topic into ``parts`` files by broker time, so a stream with one
    file per trigger sees them as successive micro-batches; the other tables
    are linked beside it."""
    table = pq.read_table(f"{src_folder}/topic_records.parquet").sort_by("timestamp")
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{dest}/topic_records-{i}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (time.time() + i, time.time() + i))
    for name in os.listdir(src_folder):
        if name.endswith(".parquet") and name != "topic_records.parquet":
            os.symlink(f"{src_folder}/{name}", f"{dest}/{name}")
    return dest


def test_relay_forwards_valid_and_rejects_rest(spark, small, scratch):
    out = scratch + "/relay"
    forwarded = relay.stream_relay(spark, small, out_dir=out)
    rejected = relay.relay_rejects(spark, out)
    total = spark.read.parquet(f"{small}/topic_records.parquet").count()
    assert forwarded.count() + rejected.count() == total
    assert forwarded.where(F.col("key").isNotNull()).count() == 0
    src = spark.read.parquet(f"{small}/topic_records.parquet").select("partition", "offset", "value")
    assert sorted(rows_of(forwarded.select("partition", "offset", "value"))) == sorted(
        rows_of(src.join(forwarded.select("partition", "offset"), ["partition", "offset"]))
    )


def test_stream_sessions_equal_batch_sessions(spark, small, scratch):
    from clickstar.plans import sessions as batch_sessions
    from clickstar.streaming.sessions import stream_device_sessions

    folder = _split_topic(small, scratch + "/topic", parts=3)
    got = stream_device_sessions(
        spark, folder, out_dir=scratch + "/s", max_files_per_trigger=1, name="topic_records-*.parquet"
    )
    want = batch_sessions.device_sessions(spark, small)
    assert sorted(rows_of(got)) == sorted(rows_of(want))


def test_stream_sessions_revise_on_late_views(spark, scratch):
    from clickstar.streaming.sessions import update_sessions

    # Made-up views: a late view bridges two sessions of device d1.
    first = spark.createDataFrame([("d1", "p", 0), ("d1", "q", 3400), ("d2", "p", 0)], "device_id string, product_id string, t long")
    table, _, _ = update_sessions(None, None, first, 1800)
    stored = first.withColumn("day", F.floor(F.col("t") / 86400).cast("long")).withColumn("batch", F.lit(0))
    late = spark.createDataFrame([("d1", "r", 1700)], "device_id string, product_id string, t long")
    table2, revised, replaced = update_sessions(table, stored, late, 1800)
    assert replaced.count() == 2
    rows = sorted((r["device_id"], r["n_views"], r["n_products"]) for r in table2.collect())
    assert rows == [("d1", 3, 3), ("d2", 1, 1)]
    assert [(r["device_id"], r["n_views"]) for r in revised.collect()] == [("d1", 3)]


def test_stream_sessions_emit_on_close_and_revise(spark, scratch):
    from clickstar.streaming.sessions import SessionStore, process_batch

    store = SessionStore(spark, scratch + "/store")
    schema = "device_id string, product_id string, t long"
    # Made-up views.  Batch 0: two sessions of d1, the first already closed by
    # the second; batch 1: time moves on and the second closes; batch 2: a late
    # view joins them, so the merged session is a revision.
    process_batch(store, spark.createDataFrame([("d1", "p", 0), ("d1", "q", 3400)], schema), 0, 1800)
    process_batch(store, spark.createDataFrame([("d2", "p", 90000)], schema), 1, 1800)
    process_batch(store, spark.createDataFrame([("d1", "r", 1700)], schema), 2, 1800)
    # Batch 3: a very late view far from any session is closed on arrival.
    process_batch(store, spark.createDataFrame([("d3", "p", 40000)], schema), 3, 1800)
    emitted = sorted((r["batch"], r["device_id"], r["n_views"], r["status"]) for r in store.emitted().collect())
    assert emitted == [(0, "d1", 1, "closed"), (1, "d1", 1, "closed"), (2, "d1", 3, "revised"), (3, "d3", 1, "closed")]
    final = sorted((r["device_id"], r["n_views"]) for r in store.sessions().collect())
    assert final == [("d1", 3), ("d2", 1), ("d3", 1)]
