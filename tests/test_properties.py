"""Properties of the merge and the de-duplication over generated inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickstar.operators.events import first_per_key
from clickstar.operators.merge import merge_by_key
from tests.compare import rows_of

keys = st.sampled_from(["", " 1", "1", "2", "3", "é", "10"])
urls = st.one_of(st.none(), st.sampled_from(["a", "b", "", "https://x/y"]))
dims = st.lists(st.tuples(keys, urls), max_size=12, unique_by=lambda r: r[0])

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(target=dims, updates=dims)
def test_merge_laws(spark, target, updates):
    schema = "product_id string, url string"
    t = spark.createDataFrame(target, schema)
    u = spark.createDataFrame(updates, schema)
    merged = merge_by_key(t, u, ["product_id"])
    rows = {r[0]: r[1] for r in merged.collect()}
    # Keys stay unique, nothing is deleted, updates win, the rest is unchanged.
    assert merged.count() == len(rows)
    assert set(rows) == {k for k, _ in target} | {k for k, _ in updates}
    assert all(rows[k] == v for k, v in updates)
    upd = {k for k, _ in updates}
    assert all(rows[k] == v for k, v in target if k not in upd)
    # Merging the same updates again changes nothing.
    assert sorted(rows_of(merge_by_key(merged, u, ["product_id"]))) == sorted(rows_of(merged))


records = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.integers(0, 3), st.integers(0, 50)),
    min_size=1, max_size=25, unique_by=lambda r: (r[1], r[2]),
)


@SETTINGS
@given(rows=records, parts=st.integers(1, 5))
def test_dedup_keeps_lowest_position_whatever_the_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "_id string, partition int, offset long").withColumn(
        "payload", F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    )
    got = {r["_id"]: r["payload"] for r in first_per_key(df.repartition(parts)).collect()}
    want = {}
    for _id, p, o in sorted(rows, key=lambda r: (r[1], r[2])):
        want.setdefault(_id, f"{p}:{o}")
    assert got == want


# Made-up URL fragments, mixing schemes, case, ports, user info and queries.
url_parts = st.lists(
    st.sampled_from(["http://", "https://", "HTTPS://", "app://", "a.example", "B.Example:8080", "u:p@", "/", "?q=1",
                     "#f", "ñ", "", "https:/", "//"]),
    max_size=6,
).map("".join)


@SETTINGS
@given(urls=st.lists(url_parts, min_size=1, max_size=20))
def test_referrer_domain_matches_python_regex(spark, urls):
    import re

    from clickstar.functions.urls import REFERRER_DOMAIN_PATTERN, referrer_domain

    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(referrer_domain(F.col("url"))).collect()]
    want = []
    for u in urls:
        m = re.search(REFERRER_DOMAIN_PATTERN, u)
        want.append(m.group(1) if m else "")
    assert got == want


members = st.one_of(st.none(), st.sampled_from(["size", "M", "1", "", "é", 'q"uote', "back\\slash"]))
elements = st.one_of(st.none(), st.tuples(members, members, members, members))


@SETTINGS
@given(options=st.lists(st.one_of(st.none(), st.lists(elements, max_size=3)), min_size=1, max_size=8))
def test_options_json_matches_python(spark, options):
    import json

    from clickstar.functions.options import options_json
    from clickstar.schema import OPTION_FIELDS, OPTION_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("option", OPTION_SCHEMA)])
    df = spark.createDataFrame([(i, o) for i, o in enumerate(options)], schema)
    got = {r[0]: r[1] for r in df.select("i", options_json(F.col("option"))).collect()}
    for i, o in enumerate(options):
        if o is None:
            assert got[i] is None
            continue
        want = [None if e is None else {k: v for k, v in zip(OPTION_FIELDS, e) if v is not None} for e in o]
        assert json.loads(got[i]) == want
        assert got[i] == json.dumps(want, separators=(",", ":"), ensure_ascii=False)


@SETTINGS
@given(agents=st.lists(st.text(alphabet="abcMozilaChrome/EdgOPRFirefoxbotSafriVersn iPhoeAndrLux();", max_size=40), min_size=1, max_size=15))
def test_user_agent_labels_match_first_rule_in_python(spark, small, agents):
    import re

    from clickstar.functions.user_agents import browser, load_rules, operating_system
    from clickstar.sources.tables import read_table

    rules = load_rules(read_table(spark, small, "ua_rules"))
    df = spark.createDataFrame([(a,) for a in agents], "user_agent string")
    got = [(r[0], r[1]) for r in df.select(browser(F.col("user_agent"), rules), operating_system(F.col("user_agent"), rules)).collect()]

    def first(agent, target):
        for rule in sorted((r for r in rules if r.target == target), key=lambda r: r.rule_id):
            if re.search(rule.pattern, agent):
                return rule.label
        return "Other"

    assert got == [(first(a, "browser"), first(a, "os")) for a in agents]
