"""The four dimensions of a batch, each derived from its de-duplicated views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.functions.urls import referrer_domain
from clickstar.functions.user_agents import Rule, browser, operating_system


def dim_time(views: DataFrame) -> DataFrame:
    """One row per observed UTC (date, hour) of views with a usable time_stamp;
    hours without views are absent."""
    ts = F.col("time_stamp")
    return (
        views.where(epochs.usable(ts))
        .select(epochs.utc_date(ts).alias("date"), epochs.utc_hour(ts).alias("hour"))
        .distinct()
        .withColumn("day_of_week", epochs.weekday(F.col("date")))
    )


def dim_product(views: DataFrame) -> DataFrame:
    """One row per non-NULL product_id; url from the view with the highest
    (time_stamp, _id), NULL lowest in both, so the url itself may be NULL."""
    return (
        views.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max_by(F.col("current_url"), F.struct("time_stamp", "_id")).alias("url"))
    )


def dim_referrer(views: DataFrame) -> DataFrame:
    """One row per distinct non-NULL referrer_url with its domain."""
    return (
        views.select("referrer_url")
        .where(F.col("referrer_url").isNotNull())
        .distinct()
        .withColumn("domain_name", referrer_domain(F.col("referrer_url")))
    )


def label_agents(agents: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add browser and os labels to a DataFrame with a user_agent column."""
    ua = F.col("user_agent")
    return agents.withColumns({"browser": browser(ua, rules), "os": operating_system(ua, rules)})


def dim_user_agent(views: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per distinct non-NULL user_agent with its browser and OS families.
    Agents are de-duplicated before the rules run, so each distinct agent is
    matched once per batch."""
    agents = views.select("user_agent").where(F.col("user_agent").isNotNull()).distinct()
    return label_agents(agents, rules).select("user_agent", "browser", "os")
