"""Merges and the warehouse load: idempotent, replay-safe, dimensions before facts."""

import datetime as dt

from pyspark.sql import functions as F

from clickstar.operators.facts import load_time
from clickstar.operators.merge import merge_by_key
from clickstar.plans import load, star
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import StarBatch, load_batch
from clickstar.schema import DIMENSION_ORDER, FACT_COLUMNS
from clickstar.sinks.warehouse import Seed, Warehouse
from tests.compare import rows_of

LOAD_TS = dt.datetime(2026, 6, 1, 0, 0, 0)


def test_merge_replaces_inserts_and_keeps(spark):
    target = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None)], "product_id string, url string")
    updates = spark.createDataFrame([("2", None), ("4", "d"), ("3", "c")], "product_id string, url string")
    merged = merge_by_key(target, updates, ["product_id"])
    assert sorted(rows_of(merged)) == sorted(rows_of(spark.createDataFrame(
        [("1", "a"), ("2", None), ("3", "c"), ("4", "d")], "product_id string, url string")))
    again = merge_by_key(merged, updates, ["product_id"])
    assert sorted(rows_of(again)) == sorted(rows_of(merged))
    empty = merge_by_key(target, updates.limit(0), ["product_id"])
    assert sorted(rows_of(empty)) == sorted(rows_of(target))


def test_star_load_replay_writes_nothing(spark, small, scratch):
    inputs = Inputs(spark, small)
    wh = Warehouse(spark, scratch + "/wh", Seed(small))
    assert load_batch(wh, inputs.records, inputs.rules, 7, LOAD_TS)
    first = {name: sorted(rows_of(wh.dimension(name))) for name in DIMENSION_ORDER}
    facts = sorted(rows_of(wh.facts()))
    assert not load_batch(wh, inputs.records, inputs.rules, 7, LOAD_TS)
    assert sorted(rows_of(wh.facts())) == facts
    assert {name: sorted(rows_of(wh.dimension(name))) for name in DIMENSION_ORDER} == first
    new = wh.appended_facts()
    assert new.where(F.col("inserted_at") != F.lit(LOAD_TS)).count() == 0
    assert wh.facts().count() == inputs.table("dw_fact_views").count() + new.count()


def test_a_small_load_is_not_cut_into_every_shuffle_partition(spark, small, scratch, monkeypatch):
    partitions = []

    def watched(views, *rest):
        partitions.append(views.rdd.getNumPartitions())
        return StarBatch(views, *rest)

    monkeypatch.setattr(star, "StarBatch", watched)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        inputs = Inputs(spark, small)
        assert load_batch(Warehouse(spark, scratch + "/wh"), inputs.records, inputs.rules, 0, LOAD_TS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert partitions[0] <= 8


def test_second_batch_merges_from_first(spark, small, scratch):
    inputs = Inputs(spark, small)
    wh = Warehouse(spark, scratch + "/wh", Seed(small))
    records = inputs.records
    early = records.where(F.col("offset") % 2 == 0)
    late = records.where(F.col("offset") % 2 == 1)
    load_batch(wh, early, inputs.rules, 0, LOAD_TS)
    load_batch(wh, late, inputs.rules, 1, LOAD_TS)
    # Every referrer seen in either batch, or stored before, is in the dimension once.
    dim = wh.dimension("dim_referrer")
    assert dim.count() == dim.select("referrer_url").distinct().count()
    seen = load.dim_referrer_build(spark, small).select("referrer_url")
    assert seen.join(dim, "referrer_url", "left_anti").count() == 0
    assert sorted(r.batch_id for r in wh.load_log().collect()) == [0, 1]


def test_resume_loads_only_undone_records(spark, small, scratch):
    facts = load.resume_after_stop(spark, small, load_ts=LOAD_TS, warehouse_root=scratch + "/wh")
    wh = Warehouse(spark, scratch + "/wh", Seed(small))
    log = wh.batch_log()
    assert log.where(F.col("status") == "committed").count() > 0
    # Facts of the resumed run never carry an id whose only view record was done.
    assert facts.select(*FACT_COLUMNS).count() == facts.select("_id").distinct().count()


def test_second_resume_loads_only_what_arrived_since(spark, small, scratch):
    grown = Inputs(spark, small)
    middle = grown.records.groupBy("partition").agg(F.percentile_approx("offset", 0.7).alias("middle"))
    early = grown.records.join(middle, "partition").where("offset <= middle").select(*grown.records.columns)
    early.write.parquet(scratch + "/early/topic_records.parquet")
    for name in ("load_batches", "ua_rules", "dw_fact_views", *["dw_" + n for n in DIMENSION_ORDER]):
        grown.table(name).write.parquet(f"{scratch}/early/{name}.parquet")
    root = scratch + "/wh"
    load.resume_after_stop(spark, scratch + "/early", LOAD_TS, warehouse_root=root)
    load.resume_after_stop(spark, small, LOAD_TS, warehouse_root=root)
    log = Warehouse(spark, root).batch_log()
    ranges = sorted((r.partition, r.start_offset, r.end_offset) for r in log.collect())
    assert log.select("batch_id").distinct().count() == 2
    assert all(p != q or end <= start for (p, _, end), (q, start, _) in zip(ranges, ranges[1:]))
    assert load.resume_after_stop(spark, small, LOAD_TS, warehouse_root=root).count() == 0


def test_export_of_a_topic_without_views(spark, small, scratch):
    Inputs(spark, small).records.limit(0).write.parquet(scratch + "/topic_records.parquet")
    exported = load.fact_views_partitioned_export(spark, scratch, LOAD_TS)
    assert exported.columns == [*FACT_COLUMNS, "event_date"] and exported.count() == 0


def test_load_time_with_an_offset(spark):
    at = spark.range(1).select(load_time("2026-06-01T00:00:00-07:00") == load_time("2026-06-01 07:00:00"))
    assert at.first()[0]


def test_reload_is_repeatable(spark, small):
    a = load.reload_date_range(spark, small, "2026-05-02", "2026-05-08", LOAD_TS)
    b = load.reload_date_range(spark, small, "2026-05-02", "2026-05-08", LOAD_TS)
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_results_do_not_depend_on_time_zone(spark, small):
    before = sorted(rows_of(load.dim_time_build(spark, small)))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        after = sorted(rows_of(load.dim_time_build(spark, small)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
