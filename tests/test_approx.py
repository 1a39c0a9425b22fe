"""Approximate jobs stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from clickstar.plans import approx, reports
from clickstar.plans.inputs import Inputs


def test_distinct_estimates_within_bounds(spark, medium):
    est = approx.approx_distinct_devices_per_product(spark, medium)
    exact = reports.distinct_devices_per_product(spark, medium)
    joined = est.join(exact.withColumnRenamed("n_views", "exact_views"), "product_id")
    assert joined.count() == exact.count() == est.count()
    rows = joined.collect()
    for r in rows:
        err = abs(r["n_devices_est"] - r["n_devices"]) / max(r["n_devices"], 1)
        assert err <= 0.15
        if r["n_devices"] <= 10:
            assert r["n_devices_est"] == r["n_devices"]
    assert all(r["n_views"] == r["exact_views"] for r in rows)
    within = sum(abs(r["n_devices_est"] - r["n_devices"]) <= 0.05 * r["n_devices"] for r in rows)
    assert within >= 0.95 * len(rows)


def test_heavy_hitters(spark, medium):
    views = Inputs(spark, medium).views(fields=["product_id"])
    n = views.count()
    exact = {r[0]: r[1] for r in views.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_products(spark, medium, share=0.01).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - exact[p]) <= 0.001 * n


def test_heavy_hitters_with_few_counters(spark, medium):
    # With k counters the undercount stays below N / (k + 1).
    views = Inputs(spark, medium).views(fields=["product_id"])
    from clickstar.operators.sketches import heavy_hitter_summary

    n = views.where(F.col("product_id").isNotNull()).count()
    exact = {r[0]: r[1] for r in views.where(F.col("product_id").isNotNull()).groupBy("product_id").count().collect()}
    summary, total = heavy_hitter_summary(views, "product_id", 5)
    assert views.select(total).first()[0] == views.count()
    for p, c in summary.collect():
        assert exact[p] - n / 6 <= c <= exact[p]


def test_quantiles_are_observed_counts_of_close_rank(spark, medium):
    import math
    from collections import defaultdict

    from clickstar.functions import epochs

    q = approx.approx_views_per_device_quantiles(spark, medium).collect()
    views = Inputs(spark, medium).views(fields=["device_id", "time_stamp"])
    ts = F.col("time_stamp")
    per_device = (
        views.where(F.col("device_id").isNotNull() & epochs.usable(ts))
        .groupBy("device_id", epochs.utc_date(ts).alias("event_date")).count().collect()
    )
    by_day = defaultdict(list)
    for r in per_device:
        by_day[r["event_date"]].append(r["count"])
    assert len(q) == len(by_day)
    for r in q:
        counts = sorted(by_day[r["event_date"]])
        n = len(counts)
        assert r["n_devices"] == n
        slack = max(1, 0.01 * n)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = r[col]
            assert value in counts
            exact_rank = max(1, math.ceil(p * n))
            # Ranks (1-based) the returned value occupies among the sorted counts.
            lo = counts.index(value) + 1
            hi = n - counts[::-1].index(value)
            assert lo - slack <= exact_rank <= hi + slack, (col, value, exact_rank, lo, hi)


def test_sample_is_reproducible_and_sized(spark, medium):
    a = approx.sampled_view_extract(spark, medium, fraction=0.2, seed=7)
    b = approx.sampled_view_extract(spark, medium, fraction=0.2, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    from clickstar.plans import load

    n = load.fact_views_build(spark, medium).count()
    k = a.count()
    sd = (n * 0.2 * 0.8) ** 0.5
    assert abs(k - 0.2 * n) <= 4 * sd
    full = load.fact_views_build(spark, medium)
    assert a.exceptAll(full).count() == 0


def test_distinct_ips_per_day_within_bounds(spark, medium):
    from clickstar.functions import epochs

    views = Inputs(spark, medium).views(fields=["ip", "time_stamp"])
    ts = F.col("time_stamp")
    exact = views.where(epochs.usable(ts)).groupBy(epochs.utc_date(ts).alias("event_date")).agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("ip").alias("ips")
    )
    rows = approx.approx_distinct_ips_per_day(spark, medium).join(exact, "event_date").collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["n_views"] == r["views"]
        assert abs(r["n_ips_est"] - r["ips"]) <= 0.15 * r["ips"]
        if r["ips"] <= 10:
            assert r["n_ips_est"] == r["ips"]
    assert sum(abs(r["n_ips_est"] - r["ips"]) <= 0.05 * r["ips"] for r in rows) >= 0.95 * len(rows)


def test_heavy_hitters_of_a_large_share_keep_the_error_bound(spark, scratch):
    # Made-up views: one product in ten records, the others all different.
    value = F.to_json(F.struct(F.col("id").cast("string").alias("_id"), F.lit("view_product_detail").alias("collection"),
                               F.when(F.col("id") % 10 == 0, "hot").otherwise(F.col("id").cast("string")).alias("product_id")))
    spark.range(40_000).select(
        F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.timestamp_seconds("id").alias("timestamp"), F.lit(0).alias("timestampType"),
    ).write.parquet(scratch + "/topic_records.parquet")
    found = {r.product_id: r.n_views_est for r in approx.approx_heavy_hitter_products(spark, scratch, share=0.05).collect()}
    assert set(found) == {"hot"} and 4000 - 40 <= found["hot"] <= 4000
