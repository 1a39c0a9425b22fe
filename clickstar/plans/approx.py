"""Approximate reports and a reproducible sample of the views."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.operators import events, facts
from clickstar.operators.sketches import approx_distinct, heavy_hitter_summary
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import latest_broker_time


def approx_distinct_devices_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: estimated distinct viewing devices and exact views."""
    views = Inputs(spark, folder).views(fields=["product_id", "device_id"])
    return views.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        approx_distinct("device_id").alias("n_devices_est"), F.count(F.lit(1)).alias("n_views")
    )


def approx_distinct_ips_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC event day: exact views and estimated distinct client addresses."""
    views = Inputs(spark, folder).views(fields=["ip", "time_stamp"])
    ts = F.col("time_stamp")
    return views.where(epochs.usable(ts)).groupBy(epochs.utc_date(ts).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_views"), approx_distinct("ip").alias("n_ips_est")
    )


def approx_heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01, k: int | None = None) -> DataFrame:
    """Products holding at least ``share`` of all views, with estimated counts.

    With ``k`` counters the estimates undercount by at most N / (k + 1), so the
    products whose estimate reaches share * N - N / (k + 1) include every product
    at or above the share and, for k >= 1000, none more than 0.001 * N below it.
    By default ``k`` is 20 / share, at least 1000, so that the error is neither above a
    twentieth of the share nor above 0.001 * N.
    """
    k = max(1000, math.ceil(20 / share)) if k is None else k
    views = Inputs(spark, folder).views(fields=["product_id"])
    summary, n = heavy_hitter_summary(views, "product_id", k)
    threshold = F.lit(share) * n - n / F.lit(k + 1)
    return summary.where(F.col("count") >= threshold).select(
        "product_id", F.col("count").cast("long").alias("n_views_est")
    )


def approx_views_per_device_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC day: devices, and the approximate 50th, 90th and 99th percentiles
    of views per device (each an observed count of that day)."""
    views = Inputs(spark, folder).views(fields=["device_id", "time_stamp"])
    ts = F.col("time_stamp")
    per_device = (
        views.where(F.col("device_id").isNotNull() & epochs.usable(ts))
        .groupBy("device_id", epochs.utc_date(ts).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_device.groupBy("event_date").agg(F.count(F.lit(1)).alias("n_devices"), q.alias("_q")).select(
        "event_date", "n_devices",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def _sampled(column: F.Column, fraction: float, seed: int) -> F.Column:
    """Keep a row when a seeded 64-bit hash of ``column`` falls below ``fraction``:
    independent of partitioning, so the same seed and input give the same rows."""
    u = F.pmod(F.xxhash64(F.lit(seed), column), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def sampled_view_extract(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0, load_ts=None) -> DataFrame:
    """Reproducible sample of the fact rows: each kept with probability ``fraction``.

    The sample is decided by the event id, so it is drawn before the
    de-duplication and only sampled views are shuffled; the result equals
    sampling the de-duplicated fact rows."""
    inputs = Inputs(spark, folder)
    v = events.views(inputs.records, keep=["partition", "offset"])
    sampled = events.first_per_key(v.where(_sampled(F.col("_id"), fraction, seed)))
    load_ts = latest_broker_time(inputs.records) if load_ts is None else load_ts
    return facts.fact_rows(sampled, load_ts)
