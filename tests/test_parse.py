"""Payload parsing: permissive per field, strict per payload."""

import pytest
from pyspark.sql import functions as F

from clickstar.functions.parse import is_json_object, malformed_reason, parse_event, parse_records
from clickstar.operators.events import views
from clickstar.plans import journeys, load, reports
from clickstar.streaming.relay import is_valid_json

# All payloads below are made up for the test; the 0xFF bytes are deliberately invalid UTF-8.
PAYLOADS = [
    b'{"_id":"a","time_stamp":12,"utm_source":true,"product_id":12,"collection":"view_product_detail",'
    b'"option":[{"option_label":"size","option_id":3}]}',
    b'{"_id":"b","time_stamp":"12","utm_source":"google","product_id":{"x": 1},"option":{"a":1}}',
    b'{"_id":"c","time_stamp":1.5,"option":[null, {}]}',
    b'{"_id":"d","time_stamp":99999999999999999999,"option":[1,2]}',
    b'[{"_id":"e"}]',
    b"nope",
    b"",
    None,
    b'{"_id":"f","time_stamp":5,"collection":"view_product_detail"',
    b'{"_id": "\xff\xfe", "time_stamp": 5}',
    b'{"_id":"g"} trailing',
    b'  {"_id":"i","Product_Id":"x","unknown":1}  ',
    b'{"_id":"j","time_stamp":-5,"option":[]}',
    b"   ",
    b'"just a string"',
]


def _records(spark):
    rows = [(0, i, v) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_fields_survive_type_mismatch(spark):
    got = {r["offset"]: r for r in parse_records(_records(spark)).collect()}
    a = got[0]
    assert (a["_id"], a["time_stamp"], a["utm_source"], a["product_id"]) == ("a", 12, True, "12")
    assert a["option"][0]["option_id"] == "3" and a["option"][0]["value_label"] is None
    b = got[1]
    assert b["_id"] == "b" and b["time_stamp"] is None and b["utm_source"] is None
    assert b["product_id"] == '{"x":1}' and b["option"] is None
    c = got[2]
    assert c["time_stamp"] is None and c["option"][0] is None and c["option"][1]["option_label"] is None
    d = got[3]
    assert d["_id"] == "d" and d["time_stamp"] is None and d["option"] is None
    assert got[11]["_id"] == "i" and got[11]["product_id"] is None
    assert got[12]["time_stamp"] == -5 and got[12]["option"] == []


def test_non_objects_give_all_null(spark):
    got = {r["offset"]: r for r in parse_records(_records(spark)).collect()}
    for off in (4, 5, 6, 7, 8, 9, 10, 13, 14):
        row = got[off].asDict()
        assert all(row[k] is None for k in row if k not in ("partition", "offset")), off


def test_malformed_reasons(spark):
    got = {
        r["offset"]: r["reason"]
        for r in _records(spark).select("offset", malformed_reason(F.col("value")).alias("reason")).collect()
    }
    assert got[0] is None and got[1] is None and got[11] is None
    assert got[4] == "not_object" and got[14] == "not_object"
    assert got[5] == "not_json" and got[8] == "not_json" and got[13] == "not_json"
    assert got[6] == "empty" and got[7] == "null" and got[9] == "bad_utf8"


def test_only_one_standard_json_object_is_parsed(spark):
    # Made up for the test: each is nearly one JSON object.
    bad = [b'{"_id":"a"} {"_id":"b"}', b'{"_id":"a"},{"_id":"b"}', b'{"_id":"a"}] [{"_id":"b"}', b'{"_id":"a"}} {"b":{}',
           b"{'_id':'a'}", b'{"_id":"a\tb"}', b'{"_id":"a","time_stamp":NaN}', b'{"_id":"a",}']
    good = [b"{}", b'{"_id":"a"}', b' {"_id":"]}"}\n', b'{"_id":"a","_id":"b"}']
    rows = spark.createDataFrame([(0, i, v) for i, v in enumerate(bad + good)], "partition int, offset long, value binary")
    value = F.col("value")
    got = rows.orderBy("offset").select(
        parse_event(value).isNotNull(), is_json_object(value), malformed_reason(value), is_valid_json(value)).collect()
    assert [tuple(r) for r in got[:len(bad)]] == [(False, False, "not_json", False)] * len(bad)
    assert [tuple(r)[:3] for r in got[len(bad):]] == [(True, True, None)] * len(good)
    assert [r[3] for r in got[len(bad):]] == [True, True, True, False]


def test_relay_validity(spark):
    got = {r["offset"]: r["ok"] for r in _records(spark).select("offset", is_valid_json(F.col("value")).alias("ok")).collect()}
    assert got[0] and got[4] and got[14] and got[11]
    assert not any(got[i] for i in (5, 6, 7, 8, 9, 10, 13))
    dup = spark.createDataFrame([(b'{"a":1,"a":2}',), (b"12",), (b"12 13",)], "value binary")
    flags = [r[0] for r in dup.select(is_valid_json(F.col("value"))).collect()]
    assert flags == [False, True, False]


def test_text_fields_keep_numbers_as_written(spark):
    # Payloads made up for the test: numbers as values, and text that only looks like a number field.
    payload = rb'{"ip": 1.50, "store_id":1e2 ,"api_version":-0,"user_id_db":12,"time_stamp":1.0,"local_time":":2.50,","user_agent":"\"ip\":3.10,","option":[{"option_id":7.0}]}'
    e = spark.createDataFrame([(payload,), (b'{"ip":1.50x}',)], "value binary").select(parse_event(F.col("value")).alias("e")).collect()
    r = e[0].e
    assert (r.ip, r.store_id, r.api_version, r.user_id_db, r.time_stamp) == ("1.50", "1e2", "-0", "12", None)
    assert (r.local_time, r.user_agent, r.option[0].option_id) == (":2.50,", '"ip":3.10,', "7.0")
    assert e[1].e is None


@pytest.mark.parametrize("number", ["1.50", "-1.50", "2e3", "2E3", "-0", "0.10"])
def test_a_lone_number_in_a_text_field_stays_as_written(spark, number):
    payloads = [(f'{{"ip":{blank}{number}}}'.encode(),) for blank in ("", " ", "\n\t")]
    got = spark.createDataFrame(payloads, "value binary").select(parse_event(F.col("value"))["ip"]).collect()
    assert [r[0] for r in got] == [number] * 3


def test_checking_for_one_object_builds_no_values(spark):
    plan = parse_records(_records(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("job", [load.dim_product_build, reports.views_by_weekday_hour, journeys.device_retention_cohorts, reports.bot_traffic_share])
def test_a_job_parses_each_payload_once(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(StructField(v,") == 1


def test_a_view_whose_type_is_written_with_an_escape_counts(spark):
    # Made-up payloads; the first spells the "v" of the type as an escape.
    payloads = [(0, 0, b'{"_id":"a","collection":"\\u0076iew_product_detail"}'), (0, 1, b'{"_id":"b","collection":"checkout"}'), (0, 2, None)]
    records = spark.createDataFrame(payloads, "partition int, offset long, value binary")
    assert [r["_id"] for r in views(records, ["_id"]).collect()] == ["a"]
