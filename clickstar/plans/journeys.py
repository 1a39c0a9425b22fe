"""What devices do over time: who brought them to a checkout, how far their sessions get, and who comes back.

No device's events are ever sorted in one task: a crawler can hold a tenth of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions import epochs
from clickstar.functions.parse import parse_records
from clickstar.functions.urls import referrer_domain
from clickstar.operators.events import first_per_key
from clickstar.operators.sessions import assign_sessions
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.views_sql import with_views
from clickstar.session import materialize

CHECKOUT, ADDITION, VIEW = "checkout", "add_to_cart_action", "view_product_detail"

# One record per event type and id, with a device and a usable instant t.
EVENTS_CTE = (
    'events AS (SELECT * FROM (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY collection, _id ORDER BY "partition", "offset") = 1) '
    f"WHERE device_id IS NOT NULL AND {sql.usable()})"
)


def events(inputs: Inputs, fields: list[str]) -> DataFrame:
    """Events of every type, each delivered once, that have a device and a usable time ``t`` (epoch seconds)."""
    wanted = list(dict.fromkeys(["_id", "collection", "device_id", "time_stamp", *fields]))
    parsed = parse_records(inputs.records, keep=["partition", "offset"], fields=wanted)
    once = first_per_key(parsed, keys=["collection", "_id"])
    return once.where(F.col("device_id").isNotNull() & epochs.usable(F.col("time_stamp"))).withColumnRenamed("time_stamp", "t")


# Reference result of checkout_referrer_attribution, as DuckDB SQL over the stored tables.
CHECKOUT_REFERRER_ATTRIBUTION_SQL = with_views(
    f'SELECT c."partition", c."offset", c._id, c.device_id, {sql.instant("c.time_stamp")} AS checkout_time, t.domain_name, {sql.instant("t.time_stamp")} AS touch_time '
    "FROM events c LEFT JOIN touches t ON t.device_id = c.device_id AND t.time_stamp <= c.time_stamp WHERE c.collection = 'checkout' "
    'QUALIFY row_number() OVER (PARTITION BY c."partition", c."offset" ORDER BY t.time_stamp DESC NULLS LAST, t."partition" DESC, t."offset" DESC) = 1',
    EVENTS_CTE,
    "touches AS (SELECT *, regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name FROM events "
    "WHERE domain_name NOT IN ('', coalesce(regexp_extract(current_url, 'https?://([^/]+)', 1), '')))",
)


def checkout_referrer_attribution(spark: SparkSession, folder: str, chunk_s: int = 86_400) -> DataFrame:
    """Each checkout with the outside site that last brought its device to the shop.

    The latest touch is looked for inside the checkout's own stretch of time, then in
    summaries of the device's earlier stretches (one row each)."""
    domain, own = referrer_domain(F.col("referrer_url")), referrer_domain(F.col("current_url"))
    touch = F.when((domain != "") & (domain != F.coalesce(own, F.lit(""))), F.struct("t", "partition", "offset", domain.alias("domain_name")))
    seen = events(Inputs(spark, folder), ["referrer_url", "current_url"]).withColumn("touch", touch)
    seen = seen.where(F.col("touch").isNotNull() | (F.col("collection") == CHECKOUT)).withColumn("chunk", F.floor(F.col("t") / chunk_s))
    seen = materialize(seen.select("partition", "offset", "_id", "device_id", "collection", "t", "touch", "chunk"))
    # Touches at the very instant of the checkout count, whatever their offset.
    upto = Window.partitionBy("device_id", "chunk").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("device_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.groupBy("device_id", "chunk").agg(F.max("touch").alias("last")).select("device_id", "chunk", F.max("last").over(earlier).alias("carried"))
    found = seen.withColumn("latest", F.max("touch").over(upto)).where(F.col("collection") == CHECKOUT).join(carried, ["device_id", "chunk"])
    credited = F.coalesce("latest", "carried")
    return found.select("partition", "offset", "_id", "device_id", epochs.instant(F.col("t")).alias("checkout_time"),
                        credited["domain_name"].alias("domain_name"), epochs.instant(credited["t"]).alias("touch_time"))


# Reference result of session_purchase_funnel, as DuckDB SQL over the stored tables.
SESSION_PURCHASE_FUNNEL_SQL = with_views(
    f"SELECT {sql.utc_date('start_t')} AS session_date, count(*) AS n_sessions, count(viewed) AS n_viewed, count(carted) AS n_carted, count(ordered) AS n_ordered, "
    "count(ordered) / nullif(count(viewed), 0) AS order_rate FROM ordered GROUP BY 1",
    EVENTS_CTE,
    "marked AS (SELECT *, CASE WHEN time_stamp - lag(time_stamp) OVER w <= 1800 THEN 0 ELSE 1 END AS opens FROM events WINDOW w AS (PARTITION BY device_id ORDER BY time_stamp))",
    "numbered AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY time_stamp, opens DESC ROWS UNBOUNDED PRECEDING) AS nr FROM marked)",
    "viewed AS (SELECT device_id, nr, min(time_stamp) AS start_t, min(CASE WHEN collection = 'view_product_detail' THEN time_stamp END) AS viewed FROM numbered GROUP BY ALL)",
    "carted AS (SELECT v.*, (SELECT min(time_stamp) FROM numbered n WHERE n.device_id = v.device_id AND n.nr = v.nr AND collection = 'add_to_cart_action' AND time_stamp >= viewed) AS carted FROM viewed v)",
    "ordered AS (SELECT v.*, (SELECT min(time_stamp) FROM numbered n WHERE n.device_id = v.device_id AND n.nr = v.nr AND collection = 'checkout' AND time_stamp >= carted) AS ordered FROM carted v)",
)


def session_purchase_funnel(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Per day, how many sessions viewed a product, then added to the cart, then checked out.

    Each step takes the first event at or after the step before, found by grouped
    minima, so a session of any length is never gathered in one place."""
    session = ["device_id", "session_start"]
    seen = materialize(assign_sessions(events(Inputs(spark, folder), []).select("device_id", "collection", "t"), gap_s))
    reached = seen.groupBy(*session).agg(F.min(F.when(F.col("collection") == VIEW, F.col("t"))).alias("viewed"))
    for kind, before, step in ((ADDITION, "viewed", "carted"), (CHECKOUT, "carted", "ordered")):
        later = seen.where(F.col("collection") == kind).join(reached.select(*session, before), session).where(F.col("t") >= F.col(before))
        reached = reached.join(later.groupBy(*session).agg(F.min("t").alias(step)), session, "left")
    counts = reached.groupBy(epochs.utc_date(F.col("session_start")).alias("session_date")).agg(
        F.count("*").alias("n_sessions"), *(F.count(step).alias(f"n_{step}") for step in ("viewed", "carted", "ordered")))
    return counts.withColumn("order_rate", F.when(F.col("n_viewed") > 0, F.col("n_ordered") / F.col("n_viewed")))


# Reference result of device_retention_cohorts, as DuckDB SQL over the stored tables.
DEVICE_RETENTION_COHORTS_SQL = with_views(
    "SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS n_devices, any_value(cohort_size) AS cohort_size, "
    "count(*) / any_value(cohort_size) AS retention FROM active JOIN sizes USING (cohort_date) GROUP BY ALL",
    f"days AS (SELECT DISTINCT device_id, {sql.utc_date()} AS day FROM (SELECT device_id, time_stamp FROM dw_fact_views UNION ALL SELECT device_id, time_stamp FROM fact_rows) "
    f"WHERE device_id IS NOT NULL AND {sql.usable()})",
    "active AS (SELECT device_id, day, min(day) OVER (PARTITION BY device_id) AS cohort_date FROM days)",
    "sizes AS (SELECT cohort_date, count(DISTINCT device_id) AS cohort_size FROM active GROUP BY 1)",
)


def device_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of the devices first seen on a day, how many view products again on each later day.

    Each device is reduced to the set of its days before the shuffle, so repeated facts
    change nothing and busy devices weigh no more than others."""
    inputs, columns = Inputs(spark, folder), ["device_id", "time_stamp"]
    facts = inputs.table("dw_fact_views").select(*columns).unionByName(inputs.views(fields=columns).select(*columns))
    day = epochs.utc_date(F.col("time_stamp"))
    devices = facts.where(F.col("device_id").isNotNull() & day.isNotNull()).groupBy("device_id").agg(F.collect_set(day).alias("days"))
    active = devices.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(F.count("*").alias("n_devices"))
    # One row per cohort and day: every device is active on day 0.
    size = F.max(F.when(F.col("day_number") == 0, F.col("n_devices"))).over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_devices") / F.col("cohort_size"))
