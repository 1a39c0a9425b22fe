"""Inputs beyond any fixed size, and sessions without a shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickstar.functions.user_agents import load_rules
from clickstar.operators.sessions import connected_components
from clickstar.session import SPLIT_CONF, checkpoint_root
from clickstar.sources.topic import read_records


def test_a_long_chain_against_its_order_is_one_component(spark):
    chain = spark.range(150).select((F.lit(1000) - F.col("id")).cast("string").alias("src"), (F.lit(999) - F.col("id")).cast("string").alias("dst"))
    rows = connected_components(chain).collect()
    assert len(rows) == 151 and {r.group_id for r in rows} == {"1000"}


def test_rules_are_not_limited_in_number(spark):
    rules = spark.range(1001).select(F.col("id").cast("int").alias("rule_id"), F.lit("os").alias("target"), F.lit("x").alias("pattern"), F.lit("X").alias("label"))
    assert len(load_rules(rules)) == 1001


def test_a_cluster_must_name_a_shared_folder():
    unset = SimpleNamespace(getCheckpointDir=lambda: SimpleNamespace(isDefined=lambda: False))
    context = SimpleNamespace(master="yarn", _jsc=SimpleNamespace(sc=lambda: unset))
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    with pytest.raises(RuntimeError, match="share"):
        checkpoint_root(session)


def test_the_topic_is_read_in_small_splits_unless_the_session_names_a_size(spark, small):
    session = spark.newSession()
    read_records(session, small)
    assert session.conf.get(SPLIT_CONF) == "16m"
    session.conf.set(SPLIT_CONF, "64m")
    read_records(session, small)
    assert session.conf.get(SPLIT_CONF) == "64m"
