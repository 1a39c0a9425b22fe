"""Reports over the product views of the topic taken as one batch.

Every report starts from the de-duplicated views (one per event id, as the
fact table holds them) and parses only the fields it reads.  Grouped counts
are planned with partial aggregation, so a hot product, store or crawler
device is reduced on the map side before any shuffle.  Joins to a dimension
are made after aggregating the views per dimension key where possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions import epochs
from clickstar.functions.parse import parse_records
from clickstar.functions.urls import referrer_domain
from clickstar.functions.user_agents import browser
from clickstar.operators import dimensions
from clickstar.operators.events import first_per_key
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.load import star_load_batch
from clickstar.plans.upkeep import relabel_agents, renew_domains
from clickstar.plans.views_sql import with_views
from clickstar.session import new_work_dir
from clickstar.sinks.warehouse import Seed, Warehouse

BOT_LABEL = "Bot"


_PRODUCT_ROWS = (
    "SELECT product_id, current_url AS url FROM batch_views WHERE product_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1"
)
_DATED = f"SELECT *, {sql.utc_date()} AS event_date FROM batch_views WHERE {sql.usable()}"
_DELAY = f"CAST(floor((epoch_us(broker_time) - time_stamp * 1000000) / 1000000.0) AS BIGINT)"


def _with_event_date(views: DataFrame) -> DataFrame:
    """Views with a usable time_stamp, with their UTC ``event_date``."""
    ts = F.col("time_stamp")
    return views.where(epochs.usable(ts)).withColumn("event_date", epochs.utc_date(ts))


def _distinct_non_null(col: str) -> F.Column:
    return F.count_distinct(F.col(col))


# Reference result of views_by_browser_os, as DuckDB SQL over the stored tables.
VIEWS_BY_BROWSER_OS_SQL = with_views(
    "SELECT l.browser, l.os, count(*) AS n_views FROM batch_views v JOIN agent_labels l ON l.user_agent = v.user_agent "
    "GROUP BY l.browser, l.os",
    sql.DIM_USER_AGENT_CTE,
)


def views_by_browser_os(spark: SparkSession, folder: str) -> DataFrame:
    """Product views per (browser, os) family pair.  Views are counted per agent
    first, so the join to the user-agent dimension sees one row per agent."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["user_agent"])
    per_agent = views.where(F.col("user_agent").isNotNull()).groupBy("user_agent").agg(F.count(F.lit(1)).alias("n"))
    labelled = dimensions.label_agents(per_agent, inputs.rules)
    return labelled.groupBy("browser", "os").agg(F.sum("n").cast("long").alias("n_views"))


# Reference result of views_per_product_day, as DuckDB SQL over the stored tables.
VIEWS_PER_PRODUCT_DAY_SQL = with_views(
    "SELECT product_id, event_date, count(*) AS n_views, count(DISTINCT device_id) AS n_devices "
    "FROM dated WHERE product_id IS NOT NULL GROUP BY product_id, event_date",
    f"dated AS ({_DATED})",
)


def views_per_product_day(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct viewing devices per product and UTC event day."""
    views = Inputs(spark, folder).views(fields=["product_id", "device_id", "time_stamp"])
    return (
        _with_event_date(views.where(F.col("product_id").isNotNull()))
        .groupBy("product_id", "event_date")
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_non_null("device_id").alias("n_devices"))
    )


# Reference result of top_products_per_day, as DuckDB SQL over the stored tables.
TOP_PRODUCTS_PER_DAY_SQL = with_views(
    "SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, n_views FROM (SELECT event_date, product_id, n_views, "
    "row_number() OVER (PARTITION BY event_date ORDER BY n_views DESC, product_id) AS rank FROM (SELECT product_id, "
    "event_date, count(*) AS n_views FROM dated WHERE product_id IS NOT NULL GROUP BY ALL)) WHERE rank <= 10",
    f"dated AS ({_DATED})",
)


def top_products_per_day(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed products of each event day (ties by product id).
    The ranking window runs over per-(product, day) counts, not over views."""
    counts = views_per_product_day(spark, folder)
    w = Window.partitionBy("event_date").orderBy(F.col("n_views").desc(), F.col("product_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("event_date", "rank", "product_id", "n_views")
    )


# Reference result of views_per_date_hour, as DuckDB SQL over the stored tables.
VIEWS_PER_DATE_HOUR_SQL = with_views(
    f"SELECT {sql.utc_date()} AS date, {sql.utc_hour()} AS hour, strftime({sql.utc_date()}, '%a') AS day_of_week, "
    f"count(*) AS n_views FROM batch_views WHERE {sql.usable()} GROUP BY ALL"
)


def views_per_date_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Views per UTC date and hour, with the weekday of the time dimension."""
    views = Inputs(spark, folder).views(fields=["time_stamp"])
    ts = F.col("time_stamp")
    return (
        views.where(epochs.usable(ts))
        .groupBy(epochs.utc_date(ts).alias("date"), epochs.utc_hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_views"))
        .select("date", "hour", epochs.weekday(F.col("date")).alias("day_of_week"), "n_views")
    )


# Reference result of views_by_weekday_hour, as DuckDB SQL over the stored tables.
VIEWS_BY_WEEKDAY_HOUR_SQL = with_views(
    f"SELECT strftime({sql.utc_date()}, '%a') AS day_of_week, {sql.utc_hour()} AS hour, count(*) AS n_views, "
    f"count(DISTINCT {sql.utc_date()}) AS n_days FROM batch_views WHERE {sql.usable()} GROUP BY ALL"
)


def views_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly pattern: views per (UTC weekday, hour) and the number of days behind each."""
    views = Inputs(spark, folder).views(fields=["time_stamp"])
    ts = F.col("time_stamp")
    per_hour = (
        views.where(epochs.usable(ts))
        .groupBy(epochs.utc_date(ts).alias("date"), epochs.utc_hour(ts).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hour.groupBy(epochs.weekday(F.col("date")).alias("day_of_week"), "hour").agg(
        F.sum("n").cast("long").alias("n_views"), F.count(F.lit(1)).alias("n_days")
    )


# Reference result of views_by_referrer_domain, as DuckDB SQL over the stored tables.
VIEWS_BY_REFERRER_DOMAIN_SQL = with_views(
    "SELECT regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name, count(*) AS n_views, "
    "count(DISTINCT referrer_url) AS n_referrers FROM batch_views WHERE referrer_url IS NOT NULL GROUP BY 1"
)


def views_by_referrer_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct referrer URLs per referrer domain.  The domain is a
    function of the URL alone, so views are counted per URL first."""
    views = Inputs(spark, folder).views(fields=["referrer_url"])
    per_url = views.where(F.col("referrer_url").isNotNull()).groupBy("referrer_url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.groupBy(referrer_domain(F.col("referrer_url")).alias("domain_name")).agg(
        F.sum("n").cast("long").alias("n_views"), F.count(F.lit(1)).alias("n_referrers")
    )


# Reference result of referrer_product_flows, as DuckDB SQL over the stored tables.
REFERRER_PRODUCT_FLOWS_SQL = with_views(
    "SELECT regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name, product_id, count(*) AS n_views, "
    "count(DISTINCT device_id) AS n_devices FROM batch_views WHERE referrer_url IS NOT NULL AND product_id IS NOT NULL "
    "GROUP BY 1, 2"
)


def referrer_product_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct devices per (referrer domain, product)."""
    views = Inputs(spark, folder).views(fields=["referrer_url", "product_id", "device_id"])
    return (
        views.where(F.col("referrer_url").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(referrer_domain(F.col("referrer_url")).alias("domain_name"), "product_id")
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_non_null("device_id").alias("n_devices"))
    )


def _with_bot_flag(inputs: Inputs, views: DataFrame) -> DataFrame:
    """Views with ``is_bot``: their agent's browser label is Bot.

    The label is an expression of the agent text alone, so it is evaluated on
    the rows at hand (after any pre-aggregation) without a second pass over the
    topic or a join."""
    label = browser(F.col("user_agent"), inputs.rules)
    return views.withColumn("is_bot", F.coalesce(label == F.lit(BOT_LABEL), F.lit(False)))


# Reference result of store_daily_kpis, as DuckDB SQL over the stored tables.
STORE_DAILY_KPIS_SQL = with_views(
    "SELECT store_id, event_date, count(*) AS n_views, count(DISTINCT device_id) AS n_devices, "
    "count(DISTINCT product_id) AS n_products, count(CASE WHEN l.browser = 'Bot' THEN 1 END) AS n_bot_views "
    "FROM dated v LEFT JOIN agent_labels l ON l.user_agent = v.user_agent WHERE store_id IS NOT NULL GROUP BY 1, 2",
    sql.DIM_USER_AGENT_CTE, f"dated AS ({_DATED})",
)


def store_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and UTC day: views, distinct devices, distinct products, crawler views."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["store_id", "device_id", "product_id", "user_agent", "time_stamp"])
    dated = _with_event_date(views.where(F.col("store_id").isNotNull()))
    return _with_bot_flag(inputs, dated).groupBy("store_id", "event_date").agg(
        F.count(F.lit(1)).alias("n_views"),
        _distinct_non_null("device_id").alias("n_devices"),
        _distinct_non_null("product_id").alias("n_products"),
        F.count(F.when(F.col("is_bot"), 1)).alias("n_bot_views"),
    )


# Reference result of bot_traffic_share, as DuckDB SQL over the stored tables.
BOT_TRAFFIC_SHARE_SQL = with_views(
    "SELECT event_date, count(*) AS n_views, count(CASE WHEN l.browser = 'Bot' THEN 1 END) AS n_bot_views, "
    "count(CASE WHEN l.browser = 'Bot' THEN 1 END) / count(*) AS bot_share "
    "FROM dated v LEFT JOIN agent_labels l ON l.user_agent = v.user_agent GROUP BY 1",
    sql.DIM_USER_AGENT_CTE, f"dated AS ({_DATED})",
)


def bot_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: views, crawler views and their share."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["user_agent", "time_stamp"])
    per_agent_day = _with_event_date(views).groupBy("event_date", "user_agent").agg(F.count(F.lit(1)).alias("n"))
    flagged = _with_bot_flag(inputs, per_agent_day)
    return (
        flagged.groupBy("event_date")
        .agg(
            F.sum("n").cast("long").alias("n_views"),
            F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).cast("long").alias("n_bot_views"),
        )
        .withColumn("bot_share", F.col("n_bot_views") / F.col("n_views"))
    )


# Reference result of distinct_devices_per_product, as DuckDB SQL over the stored tables.
DISTINCT_DEVICES_PER_PRODUCT_SQL = with_views(
    "SELECT product_id, count(DISTINCT device_id) AS n_devices, count(*) AS n_views FROM batch_views "
    "WHERE product_id IS NOT NULL GROUP BY 1"
)


def distinct_devices_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Exact reach per product: distinct devices and views."""
    views = Inputs(spark, folder).views(fields=["product_id", "device_id"])
    return (
        views.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(_distinct_non_null("device_id").alias("n_devices"), F.count(F.lit(1)).alias("n_views"))
    )


# Reference result of option_value_views, as DuckDB SQL over the stored tables.
OPTION_VALUE_VIEWS_SQL = with_views(
    "SELECT option_label, value_label, count(*) AS n_views, count(DISTINCT product_id) AS n_products FROM ("
    "SELECT DISTINCT b._id, b.product_id, u.e.option_label AS option_label, u.e.value_label AS value_label "
    "FROM batch_views b, UNNEST(b.option) AS u(e)) GROUP BY 1, 2"
)


def option_value_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views and distinct products per selected (option_label, value_label).

    A view counts once per pair however many of its elements carry it; the
    pairs of one view are made distinct inside its own array, without a shuffle.
    """
    views = Inputs(spark, folder).views(fields=["option", "product_id"])
    pairs = F.array_distinct(
        F.transform(
            F.col("option"),
            lambda e: F.struct(e["option_label"].alias("option_label"), e["value_label"].alias("value_label")),
        )
    )
    return (
        views.select("product_id", F.explode(pairs).alias("p"))
        .groupBy(F.col("p.option_label").alias("option_label"), F.col("p.value_label").alias("value_label"))
        .agg(F.count(F.lit(1)).alias("n_views"), _distinct_non_null("product_id").alias("n_products"))
    )


# Reference result of unclassified_user_agents, as DuckDB SQL over the stored tables.
UNCLASSIFIED_USER_AGENTS_SQL = with_views(
    "SELECT v.user_agent, l.os, count(*) AS n_views, count(DISTINCT v.device_id) AS n_devices "
    "FROM batch_views v JOIN agent_labels l ON l.user_agent = v.user_agent WHERE l.browser = 'Other' GROUP BY 1, 2",
    sql.DIM_USER_AGENT_CTE,
)


def unclassified_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Agents of product views that no browser rule recognises, with their views
    and distinct devices."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["user_agent", "device_id"]).where(F.col("user_agent").isNotNull())
    per_agent = views.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("n_views"), _distinct_non_null("device_id").alias("n_devices")
    )
    labelled = dimensions.label_agents(per_agent, inputs.rules)
    return labelled.where(F.col("browser") == F.lit("Other")).select("user_agent", "os", "n_views", "n_devices")


# Reference result of late_arrival_report, as DuckDB SQL over the stored tables.
LATE_ARRIVAL_REPORT_SQL = with_views(
    f"SELECT event_date, count(*) AS n_views, count(CASE WHEN {_DELAY} > 3600 THEN 1 END) AS n_late, "
    f"max({_DELAY}) AS max_delay_s FROM dated GROUP BY 1",
    f"dated AS ({_DATED})",
)


def late_arrival_report(spark: SparkSession, folder: str, late_s: int = 3600) -> DataFrame:
    """Per UTC event day: views, views that reached the topic more than
    ``late_s`` seconds after their event time, and the largest delay."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["time_stamp"], keep=["timestamp"])
    dated = _with_event_date(views).withColumn(
        "delay_s", epochs.delay_seconds(F.col("time_stamp"), F.col("timestamp"))
    )
    return dated.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count(F.when(F.col("delay_s") > F.lit(late_s), 1)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )


# Reference result of epoch_range_audit, as DuckDB SQL over the stored tables.
EPOCH_RANGE_AUDIT_SQL = with_views(
    f"SELECT \"partition\", \"offset\", _id, time_stamp, broker_time, {sql.usable()} AS in_range FROM batch_views "
    f"WHERE time_stamp IS NOT NULL AND (NOT {sql.usable()} OR abs(time_stamp - epoch(broker_time)) > 365 * 86400)"
)


def epoch_range_audit(spark: SparkSession, folder: str, max_skew_days: int = 365) -> DataFrame:
    """Views whose time_stamp is unusable (outside years 1 to 9999) or lies more
    than ``max_skew_days`` from the broker time, such as milliseconds sent as seconds."""
    views = Inputs(spark, folder).views(fields=["_id", "time_stamp"], keep=["timestamp"])
    ts = F.col("time_stamp")
    broker_s = F.unix_micros(F.col("timestamp")) / F.lit(1_000_000)
    skew = F.abs(ts.cast("double") - broker_s) > F.lit(max_skew_days * 86400)
    return (
        views.where(ts.isNotNull() & (~epochs.usable(ts) | skew))
        .select(
            "partition", "offset", "_id", "time_stamp",
            F.col("timestamp").alias("broker_time"),
            epochs.usable(ts).alias("in_range"),
        )
    )


# Reference result of recommendation_click_through, as DuckDB SQL over the stored tables.
RECOMMENDATION_CLICK_THROUGH_SQL = with_views(
    "SELECT product_id, event_date, n_shown, n_clicked, CASE WHEN n_shown > 0 THEN n_clicked / n_shown END AS ctr FROM ("
    "SELECT product_id, event_date, count(CASE WHEN collection = 'product_detail_recommendation_visible' THEN 1 END) AS n_shown, "
    "count(CASE WHEN collection = 'product_detail_recommendation_clicked' THEN 1 END) AS n_clicked FROM kept "
    "WHERE product_id IS NOT NULL GROUP BY 1, 2)",
    "kept AS (SELECT *, " + sql.utc_date() + " AS event_date FROM parsed WHERE collection IN "
    "('product_detail_recommendation_visible', 'product_detail_recommendation_clicked') AND " + sql.usable() + " "
    "QUALIFY row_number() OVER (PARTITION BY collection, _id ORDER BY \"partition\", \"offset\") = 1)",
)


def recommendation_click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendation blocks shown and clicked per product and UTC day, one
    record per (event type, event id), and the click-through rate."""
    shown, clicked = "product_detail_recommendation_visible", "product_detail_recommendation_clicked"
    return _event_ratio(spark, folder, {shown: "n_shown", clicked: "n_clicked"}, "n_clicked", "n_shown", "ctr")


# Reference result of view_to_cart_funnel, as DuckDB SQL over the stored tables.
VIEW_TO_CART_FUNNEL_SQL = with_views(
    "SELECT product_id, event_date, n_views, n_carts, CASE WHEN n_views > 0 THEN n_carts / n_views END AS cart_rate FROM ("
    "SELECT product_id, event_date, count(CASE WHEN collection = 'view_product_detail' THEN 1 END) AS n_views, "
    "count(CASE WHEN collection = 'add_to_cart_action' THEN 1 END) AS n_carts FROM kept "
    "WHERE product_id IS NOT NULL GROUP BY 1, 2)",
    "kept AS (SELECT *, " + sql.utc_date() + " AS event_date FROM (SELECT * FROM parsed WHERE collection IN "
    "('view_product_detail', 'add_to_cart_action') "
    "QUALIFY row_number() OVER (PARTITION BY collection, _id ORDER BY \"partition\", \"offset\") = 1) "
    "WHERE " + sql.usable() + ")",
)


def view_to_cart_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Product-page views against add-to-cart actions per product and UTC day."""
    return _event_ratio(
        spark, folder, {"view_product_detail": "n_views", "add_to_cart_action": "n_carts"},
        "n_carts", "n_views", "cart_rate",
    )


def _event_ratio(spark, folder, kinds: dict[str, str], num: str, den: str, ratio: str) -> DataFrame:
    """Counts of two event types per product and UTC day, one record per
    (event type, event id) - the lowest (partition, offset) - and their ratio."""
    inputs = Inputs(spark, folder)
    parsed = parse_records(inputs.records, fields=["_id", "collection", "product_id", "time_stamp"])
    one = first_per_key(parsed.where(F.col("collection").isin(list(kinds))), keys=["collection", "_id"])
    dated = _with_event_date(one.where(F.col("product_id").isNotNull()))
    counts = [F.count(F.when(F.col("collection") == F.lit(k), 1)).alias(v) for k, v in kinds.items()]
    return (
        dated.groupBy("product_id", "event_date")
        .agg(*counts)
        .withColumn(ratio, F.when(F.col(den) > 0, F.col(num) / F.col(den)))
        .select("product_id", "event_date", *kinds.values(), ratio)
    )


# Reference result of new_products_first_seen, as DuckDB SQL over the stored tables.
NEW_PRODUCTS_FIRST_SEEN_SQL = with_views(
    f"SELECT d.product_id, d.url, count(*) AS n_views, min({sql.instant('v.time_stamp')}) AS first_seen "
    f"FROM ({_PRODUCT_ROWS}) d JOIN batch_views v ON v.product_id = d.product_id "
    "WHERE NOT EXISTS (SELECT 1 FROM dw_dim_product s WHERE s.product_id = d.product_id) GROUP BY 1, 2"
)


def new_products_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Products viewed in the topic that the stored product dimension lacks,
    with their url, views and first usable view instant (one aggregation)."""
    inputs = Inputs(spark, folder)
    views = inputs.views(fields=["_id", "product_id", "current_url", "time_stamp"])
    per_product = views.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.max_by(F.col("current_url"), F.struct("time_stamp", "_id")).alias("url"),
        F.count(F.lit(1)).alias("n_views"),
        F.min(epochs.instant(F.col("time_stamp"))).alias("first_seen"),
    )
    stored = inputs.table("dw_dim_product").select("product_id")
    return per_product.join(stored, "product_id", "left_anti").select("product_id", "url", "n_views", "first_seen")


# Reference result of product_url_changes, as DuckDB SQL over the stored tables.
PRODUCT_URL_CHANGES_SQL = with_views(
    f"SELECT s.product_id, s.url AS old_url, d.url AS new_url FROM dw_dim_product s JOIN ({_PRODUCT_ROWS}) d "
    "ON d.product_id = s.product_id WHERE s.url IS DISTINCT FROM d.url"
)


def product_url_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored products whose url the batch's product dimension replaces."""
    inputs = Inputs(spark, folder)
    new = dimensions.dim_product(inputs.views(fields=["product_id", "current_url", "time_stamp"]))
    old = inputs.table("dw_dim_product").select("product_id", F.col("url").alias("old_url"))
    return (
        old.join(new.withColumnRenamed("url", "new_url"), "product_id")
        .where(~F.col("old_url").eqNullSafe(F.col("new_url")))
        .select("product_id", "old_url", "new_url")
    )


# Reference result of referential_integrity_check, as DuckDB SQL over the stored tables.
REFERENTIAL_INTEGRITY_CHECK_SQL = with_views(
    "SELECT 'time' AS dimension, strftime(date, '%Y-%m-%d') || ' ' || lpad(CAST(hour AS VARCHAR), 2, '0') AS key_value, "
    "count(*) AS n_facts FROM (SELECT " + sql.utc_date() + " AS date, " + sql.utc_hour() + " AS hour FROM facts WHERE "
    + sql.usable() + ") f WHERE NOT EXISTS (SELECT 1 FROM d_time d WHERE d.date = f.date AND d.hour = f.hour) GROUP BY 1, 2 "
    "UNION ALL SELECT 'product', product_id, count(*) FROM facts f WHERE product_id IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM d_product d WHERE d.product_id = f.product_id) GROUP BY 1, 2 "
    "UNION ALL SELECT 'referrer', referrer_url, count(*) FROM facts f WHERE referrer_url IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM d_referrer d WHERE d.referrer_url = f.referrer_url) GROUP BY 1, 2 "
    "UNION ALL SELECT 'user_agent', user_agent, count(*) FROM facts f WHERE user_agent IS NOT NULL AND NOT EXISTS ("
    "SELECT 1 FROM d_agent d WHERE d.user_agent = f.user_agent) GROUP BY 1, 2",
    f"facts AS (SELECT {sql.FACT_COLUMN_LIST} FROM dw_fact_views UNION ALL SELECT {sql.FACT_COLUMN_LIST} FROM fact_rows)",
    f"d_time AS (SELECT date, hour FROM dw_dim_time UNION SELECT {sql.utc_date()}, {sql.utc_hour()} FROM batch_views "
    f"WHERE {sql.usable()})",
    "d_product AS (SELECT product_id FROM dw_dim_product UNION SELECT product_id FROM batch_views WHERE product_id IS NOT NULL)",
    "d_referrer AS (SELECT referrer_url FROM dw_dim_referrer UNION SELECT referrer_url FROM batch_views "
    "WHERE referrer_url IS NOT NULL)",
    "d_agent AS (SELECT user_agent FROM dw_dim_user_agent UNION SELECT user_agent FROM batch_views WHERE user_agent IS NOT NULL)",
)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a row in their dimension, after a one-batch load.

    Fact keys are counted per dimension key before the anti join, so hot keys
    never reach the join as individual rows."""
    root = new_work_dir(spark, "integrity")
    facts = star_load_batch(spark, folder, warehouse_root=root)
    wh = Warehouse(spark, root, Seed(folder))
    ts = F.col("time_stamp")
    checks = []
    for dim_name, dim_key, fact_key in [
        ("product", "product_id", F.col("product_id")),
        ("referrer", "referrer_url", F.col("referrer_url")),
        ("user_agent", "user_agent", F.col("user_agent")),
    ]:
        counts = facts.where(fact_key.isNotNull()).groupBy(fact_key.alias("key_value")).agg(F.count(F.lit(1)).alias("n_facts"))
        dim_keys = wh.dimension("dim_" + dim_name).select(F.col(dim_key).alias("key_value"))
        checks.append(counts.join(dim_keys, "key_value", "left_anti").select(F.lit(dim_name).alias("dimension"), "key_value", "n_facts"))
    time_counts = facts.where(epochs.usable(ts)).groupBy(
        epochs.utc_date(ts).alias("date"), epochs.utc_hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_facts"))
    time_dim = wh.dimension("dim_time").select("date", "hour")
    missing_time = time_counts.join(time_dim, ["date", "hour"], "left_anti").select(
        F.lit("time").alias("dimension"),
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(" "), F.lpad(F.col("hour").cast("string"), 2, "0")).alias("key_value"),
        "n_facts",
    )
    out = missing_time
    for c in checks:
        out = out.unionByName(c)
    return out


# Reference result of reclassify_user_agents, as DuckDB SQL over the stored tables.
RECLASSIFY_USER_AGENTS_SQL = (
    "WITH agents AS (SELECT user_agent FROM dw_dim_user_agent)," + sql.AGENT_LABELS_CTE + " "
    "SELECT s.user_agent, s.browser AS old_browser, s.os AS old_os, l.browser AS new_browser, l.os AS new_os "
    "FROM dw_dim_user_agent s JOIN agent_labels l ON l.user_agent = s.user_agent "
    "WHERE s.browser IS DISTINCT FROM l.browser OR s.os IS DISTINCT FROM l.os"
)


def reclassify_user_agents(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Re-label every stored agent with the current rules; report the agents
    whose labels change, and store the new labels."""
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "reclassified-user-agents"), Seed(folder))
    return relabel_agents(warehouse, Inputs(spark, folder).rules)


# Reference result of rebuild_referrer_domains, as DuckDB SQL over the stored tables.
REBUILD_REFERRER_DOMAINS_SQL = (
    "SELECT referrer_url, domain_name AS old_domain, regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS new_domain "
    "FROM dw_dim_referrer WHERE domain_name IS DISTINCT FROM regexp_extract(referrer_url, 'https?://([^/]+)', 1)"
)


def rebuild_referrer_domains(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Recompute every stored referrer's domain with the current rule; report the
    referrers whose domain changes, and store the new domains."""
    changed = renew_domains(Warehouse(spark, warehouse_root or new_work_dir(spark, "rebuilt-referrers"), Seed(folder)))
    return changed.withColumnsRenamed({"old_domain_name": "old_domain", "new_domain_name": "new_domain"})
