"""The stored warehouse: changes appear in one step, survive crashes and touch only their own parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickstar.plans import daily, load, upkeep
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import load_batch
from clickstar.schema import DIMENSION_ORDER
from clickstar.sinks import warehouse as stored
from clickstar.sinks.warehouse import FACT_TABLE, Change, Seed, Warehouse
from clickstar.streaming.load import LOAD_BATCH_AUDIT_TRAIL_SQL, load_batch_audit_trail
from tests.compare import assert_same, rows_of

LOAD_TS = dt.datetime(2026, 6, 1)


def contents(warehouse):
    return {name: sorted(rows_of(warehouse.read(name))) for name in [*DIMENSION_ORDER, FACT_TABLE]}


def parts(inputs, n=3):
    return [inputs.records.where(F.col("offset") % n == i) for i in range(n)]


def products(spark, *rows):
    return spark.createDataFrame(rows, "product_id string, url string")


class Lost(Exception):
    pass


def lose(monkeypatch, owner, name, when):
    """Let a method fail, as if the machine had gone, once ``when(number of the call, arguments)`` holds."""
    real, calls = getattr(owner, name), iter(range(1000))

    def method(self, *args):
        if when(next(calls), args):
            raise Lost
        return real(self, *args)

    monkeypatch.setattr(owner, name, method)


def test_a_merge_rewrites_only_the_parts_it_touches(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    change = warehouse.change()
    assert change.merge("dim_product", spark.range(200).selectExpr("cast(id as string) AS product_id", "'old' AS url")) == 200
    change.commit()
    before = warehouse.snapshot()["tables"]["dim_product"]
    change = warehouse.change()
    assert change.merge("dim_product", products(spark, ("7", None), ("8", "old"))) == 2
    change.commit()
    after = Warehouse(spark, scratch).snapshot()["tables"]["dim_product"]
    assert len(before) == stored.BUCKETS and [part for part in before if before[part] != after[part]] == [
        str(spark.range(1).select(F.pmod(F.xxhash64(F.lit("7")), F.lit(stored.BUCKETS))).first()[0])]
    rows = {r.product_id: r.url for r in Warehouse(spark, scratch).dimension("dim_product").collect()}
    assert len(rows) == 200 and rows["7"] is None and rows["8"] == "old"
    number = warehouse.snapshot()["number"]
    change = warehouse.change()
    change.merge("dim_product", products(spark, ("7", None)))
    change.commit()
    assert warehouse.snapshot()["number"] == number


def test_a_load_lost_at_any_write_leaves_nothing_and_can_be_repeated(spark, small, scratch, monkeypatch):
    inputs = Inputs(spark, small)
    early, late, _ = parts(inputs)
    warehouse = Warehouse(spark, scratch + "/wh", Seed(small))
    load_batch(warehouse, early, inputs.rules, 0, LOAD_TS)
    before = contents(warehouse)
    for table in ("dim_time", "dim_product", FACT_TABLE, stored.LOAD_LOG, None):
        with monkeypatch.context() as patched, pytest.raises(Lost):
            lose(patched, *((Change, "_write", lambda _, args: args[0] == table) if table else (Warehouse, "commit", lambda *_: True)))
            load_batch(warehouse, late, inputs.rules, 1, LOAD_TS)
        assert not warehouse.has_batch(1) and warehouse.load_log().count() == 1
    assert contents(Warehouse(spark, scratch + "/wh")) == before
    assert load_batch(warehouse, late, inputs.rules, 1, LOAD_TS) and not load_batch(warehouse, late, inputs.rules, 1, LOAD_TS)
    clean = Warehouse(spark, scratch + "/clean", Seed(small))
    load_batch(clean, early, inputs.rules, 0, LOAD_TS)
    load_batch(clean, late, inputs.rules, 1, LOAD_TS)
    assert contents(warehouse) == contents(clean)


def test_many_loads_merge_their_files(spark, small, scratch, monkeypatch):
    monkeypatch.setattr(stored, "MERGE_AT", 2)
    inputs = Inputs(spark, small)
    many, one = Warehouse(spark, scratch + "/many"), Warehouse(spark, scratch + "/one")
    for i, part in enumerate(parts(inputs, 5)):
        load_batch(many, part, inputs.rules, i, LOAD_TS)
    assert max(len(folders) for folders in many.snapshot()["tables"][FACT_TABLE].values()) <= 3
    assert sum(r.n_fact_views for r in many.load_log().collect()) == many.facts().count()
    load_batch(one, inputs.records, inputs.rules, 0, LOAD_TS)
    for name in ("dim_time", "dim_referrer", "dim_user_agent"):
        assert sorted(rows_of(many.read(name))) == sorted(rows_of(one.read(name)))


def test_two_jobs_cannot_both_commit(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    first, second = warehouse.change(), warehouse.change()
    for change in (first, second):
        change.merge("dim_product", products(spark, ("1", "a")))
    first.commit()
    with pytest.raises(RuntimeError):
        second.commit()


def test_a_backfill_leaves_other_days_untouched(spark, small, scratch):
    load.reload_date_range(spark, small, "2026-05-02", "2026-05-08", LOAD_TS, scratch)
    before = Warehouse(spark, scratch).snapshot()["tables"][FACT_TABLE]
    rows = sorted(rows_of(load.reload_date_range(spark, small, "2026-05-05", "2026-05-06", LOAD_TS, scratch)))
    after = Warehouse(spark, scratch).snapshot()["tables"][FACT_TABLE]
    assert {day for day in before if before[day] != after.get(day)} == {"2026-05-05", "2026-05-06"}
    assert rows == sorted(rows_of(load.reload_date_range(spark, small, "2026-05-02", "2026-05-08", LOAD_TS)))


def test_nightly_run_is_repeatable_also_after_a_crash(spark, small, scratch, monkeypatch):
    result = sorted(rows_of(upkeep.warehouse_nightly_run(spark, small, LOAD_TS, scratch + "/clean")))
    number = Warehouse(spark, scratch + "/clean").snapshot()["number"]
    assert sorted(rows_of(upkeep.warehouse_nightly_run(spark, small, "2027-01-01", scratch + "/clean"))) == result
    assert number == 4
    for commit in range(4):
        with monkeypatch.context() as patched, pytest.raises(Lost):
            # Each run gets one step further than the last.
            lose(patched, Warehouse, "commit", lambda call, _: call == min(commit, 1))
            upkeep.warehouse_nightly_run(spark, small, LOAD_TS, scratch + "/crashed")
    assert sorted(rows_of(upkeep.warehouse_nightly_run(spark, small, LOAD_TS, scratch + "/crashed"))) == result


def test_undone_loads_can_be_repeated(spark, small, scratch):
    inputs = Inputs(spark, small)
    warehouse, states = Warehouse(spark, scratch, Seed(small)), []
    for i, part in enumerate(parts(inputs)):
        states.append(contents(warehouse))
        load_batch(warehouse, part, inputs.rules, i, LOAD_TS)
    final = contents(warehouse)
    warehouse.undo_from(3)
    assert contents(warehouse) == final
    warehouse.undo_from(1)
    assert contents(Warehouse(spark, scratch)) == states[1] and warehouse.load_log().count() == 1
    for i in (1, 2):
        load_batch(warehouse, parts(inputs)[i], inputs.rules, i, LOAD_TS)
    assert contents(warehouse) == final
    warehouse.undo_from(0)
    assert contents(warehouse) == states[0] and not warehouse.has_batch(0)


def test_history_keeps_every_value(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    change = warehouse.change()
    change.merge("dim_product", products(spark, ("1", "a"), ("2", "b")))
    change.keep_history("dim_product")
    change.commit()
    for day, rows in [(1, [("1", None)]), (2, [("1", None), ("2", "b"), ("3", "c")]), (3, [("1", "a")])]:
        change = warehouse.change()
        change.merge("dim_product", products(spark, *rows), dt.datetime(2026, 1, day))
        change.commit()
    found = sorted((r.product_id, r.d, r.e, r.url or "") for r in warehouse.versions("dim_product").selectExpr(
        "product_id", "coalesce(unix_micros(valid_from) div 86400000000 - 20453, 0) AS d", "coalesce(unix_micros(valid_to) div 86400000000 - 20453, 0) AS e", "url").collect())
    assert found == [("1", 0, 1, "a"), ("1", 1, 3, ""), ("1", 3, 0, "a"), ("2", 0, 0, "b"), ("3", 2, 0, "c")]


def test_daily_merges_are_not_repeated(spark, small, scratch):
    first = daily.dimension_history(spark, small, scratch)
    current = sorted(rows_of(first.where("valid_to IS NULL AND dimension = 'product'").select("key_value", "url")))
    assert current == sorted(rows_of(Warehouse(spark, scratch).dimension("dim_product")))
    assert sorted(rows_of(daily.dimension_history(spark, small, scratch))) == sorted(rows_of(first))


def test_audit_trail_adds_up_to_the_facts(spark, small, scratch):
    trail = load_batch_audit_trail(spark, small, scratch)
    assert_same(trail.drop("loaded_at"), small, LOAD_BATCH_AUDIT_TRAIL_SQL)
    log = trail.collect()
    facts = Warehouse(spark, scratch + "/warehouse").facts()
    assert sorted(r.batch_id for r in log) == list(range(len(log)))
    assert {r.loaded_at: r.n_fact_views for r in log if r.n_fact_views} == {r.inserted_at: r["count"] for r in facts.groupBy("inserted_at").count().collect()}
