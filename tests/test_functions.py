"""Column functions: epochs, referrer domains, option JSON and user-agent rules."""

import datetime as dt

from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.functions.options import options_json
from clickstar.functions.urls import referrer_domain
from clickstar.functions.user_agents import Rule, browser, load_rules, operating_system
from clickstar.sources.tables import read_table


def test_epoch_parts_are_utc(spark):
    df = spark.createDataFrame([(1704150000,), (1704150000000,), (None,), (-62135596800,), (253402300799,), (-1,)], "t long")
    rows = df.select(
        epochs.utc_date(F.col("t")).alias("d"), epochs.utc_hour(F.col("t")).alias("h"),
        epochs.weekday(epochs.utc_date(F.col("t"))).alias("w"), epochs.usable(F.col("t")).alias("u"),
    ).collect()
    assert (rows[0]["d"], rows[0]["h"], rows[0]["w"]) == (dt.date(2024, 1, 1), 23, "Mon")
    assert rows[1]["d"] is None and not rows[1]["u"]
    assert rows[2]["d"] is None and rows[2]["u"] is False
    assert rows[3]["d"] == dt.date(1, 1, 1) and rows[4]["d"] == dt.date(9999, 12, 31) and rows[4]["h"] == 23
    assert (rows[5]["d"], rows[5]["h"]) == (dt.date(1969, 12, 31), 23)


def test_referrer_domain_rule(spark):
    cases = [
        ("http://Example.COM:8080/x", "Example.COM:8080"),
        ("https://example.com?q=1", "example.com?q=1"),
        ("https://u:p@example.com/", "u:p@example.com"),
        ("app://x/https://inner.example/p", "inner.example"),
        ("", ""),
        ("HTTPS://example.com/", ""),
        ("android-app://com.example.app/", ""),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "url string, want string")
    for r in df.select(referrer_domain(F.col("url")).alias("got"), "want").collect():
        assert r["got"] == r["want"]


def test_options_json(spark):
    df = spark.createDataFrame(
        [([("size", "1", None, None)],), ([],), (None,), ([(None, None, None, None)],)],
        "option array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>",
    )
    got = [r[0] for r in df.select(options_json(F.col("option"))).collect()]
    assert got == ['[{"option_label":"size","option_id":"1"}]', "[]", None, "[{}]"]


def test_rules_first_match_wins(spark, small):
    rules = load_rules(read_table(spark, small, "ua_rules"))
    # Agent strings written for the test in the shape of common browsers.
    agents = [
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 Edg/120.0.0.0",
        "Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Mobile Safari/537.36",
        "Mozilla/5.0 (compatible; Googlebot/2.1)",
        "???",
        "",
        None,
    ]
    df = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    got = [(r[0], r[1]) for r in df.select(browser(F.col("user_agent"), rules), operating_system(F.col("user_agent"), rules)).collect()]
    assert got[0] == ("Edge", "Windows")
    assert got[1] == ("Chrome Mobile", "Android")
    assert got[2] == ("Bot", "Other")
    assert got[3] == ("Other", "Other") and got[4] == ("Other", "Other")
    assert got[5] == (None, None)


def test_rule_order_is_by_rule_id(spark):
    rules = [Rule(2, "browser", "Chrome/", "Chrome"), Rule(1, "browser", "Edg/", "Edge")]
    df = spark.createDataFrame([("Chrome/1 Edg/2",)], "user_agent string")
    assert df.select(browser(F.col("user_agent"), rules)).first()[0] == "Edge"
