"""Edge cases of the load, on a small topic built by the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clickstar.functions.user_agents import Rule
from clickstar.plans.star import StarBatch

RULES = [Rule(1, "browser", "bot", "Bot"), Rule(2, "browser", "Chrome/", "Chrome"), Rule(101, "os", "Android", "Android")]
LOAD_TS = dt.datetime(2026, 6, 1)


def view(**fields):
    base = {"collection": "view_product_detail", "time_stamp": 1704150000, "product_id": "1",
            "current_url": "https://shop.example/p/1", "referrer_url": "https://ref.example/x",
            "user_agent": "Chrome/1 Android", "device_id": "d"}
    base.update(fields)
    return json.dumps(base).encode()


def _batch(spark, payloads):
    # Made-up topic records: one partition, offsets in order.
    rows = [(0, i, p, dt.datetime(2024, 1, 2)) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    return StarBatch.from_records(records, RULES, LOAD_TS)


def test_load_edge_cases(spark):
    batch = _batch(spark, [
        view(_id="a", utm_source="google"),                       # wrongly typed field: only it is lost
        view(_id="b", time_stamp="12"),                           # quoted epoch: fact row, no hour
        view(_id="c", time_stamp=1704150000000),                  # milliseconds: fact row, no hour
        view(_id="d", collection="VIEW_PRODUCT_DETAIL"),          # not exactly the event type
        json.dumps({"_id": "e", "collection": "click"}).encode(),  # another type first ...
        view(_id="e", product_id="2"),                            # ... cannot displace the view
        view(_id=None, product_id="3"),                           # NULL ids collapse into one view
        view(_id=None, product_id="4"),
        view(_id="f", product_id=None, referrer_url=None, user_agent=None),  # NULL keys: fact only
        view(_id="g", product_id=12),                             # a JSON number as product id
        view(_id="a", current_url="https://shop.example/p/1?again"),  # redelivery: first copy wins
        b"nope",
        None,
    ])
    facts = {r["_id"]: r for r in batch.fact_views.collect()}
    assert set(facts) == {"a", "b", "c", "e", None, "f", "g"}
    assert facts["a"]["current_url"] == "https://shop.example/p/1"
    assert facts["b"]["time_stamp"] is None and facts["c"]["time_stamp"] == 1704150000000
    assert facts["e"]["product_id"] == "2" and facts[None]["product_id"] == "3"
    assert facts["g"]["product_id"] == "12"
    assert {r["inserted_at"] for r in facts.values()} == {LOAD_TS}
    hours = {(r["date"], r["hour"], r["day_of_week"]) for r in batch.dimension("dim_time").collect()}
    assert hours == {(dt.date(2024, 1, 1), 23, "Mon")}
    products = {r["product_id"] for r in batch.dimension("dim_product").collect()}
    assert products == {"1", "2", "3", "12"}
    agents = {(r["user_agent"], r["browser"], r["os"]) for r in batch.dimension("dim_user_agent").collect()}
    assert agents == {("Chrome/1 Android", "Chrome", "Android")}
    assert {r["referrer_url"] for r in batch.dimension("dim_referrer").collect()} == {"https://ref.example/x"}


def test_every_fact_key_is_in_its_dimension(spark, small):
    from clickstar.plans.inputs import Inputs

    inputs = Inputs(spark, small)
    batch = StarBatch.from_records(inputs.records, inputs.rules, LOAD_TS)
    facts = batch.fact_views
    for dim, key in [("dim_product", "product_id"), ("dim_referrer", "referrer_url"), ("dim_user_agent", "user_agent")]:
        keys = batch.dimension(dim).select(key)
        assert facts.where(F.col(key).isNotNull()).join(keys, key, "left_anti").count() == 0
        assert keys.count() == keys.distinct().count()
    # The empty batch changes nothing and builds empty tables.
    empty = StarBatch.from_records(inputs.records.limit(0), inputs.rules, LOAD_TS)
    assert all(df.count() == 0 for df in empty.tables().values())
