"""Loads with one batch per day of the topic: what each load changed, and how to undo it."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.user_agents import Rule
from clickstar.operators.events import batch_views
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import StarBatch, load_batch, merge_dimensions, write_views
from clickstar.plans.upkeep import facts_with_dimensions
from clickstar.plans.views_sql import with_views
from clickstar.schema import FACT_COLUMNS, FACT_EVENT_FIELDS
from clickstar.session import new_work_dir
from clickstar.sinks.warehouse import Seed, Warehouse
from clickstar.sources.topic import by_broker_day


def end_of(day: dt.date) -> dt.datetime:
    """Midnight UTC that ends a day."""
    return dt.datetime.combine(day, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)


# Reference result of dimension_history, as DuckDB SQL over the stored tables.
DIMENSION_HISTORY_SQL = with_views(
    "SELECT dimension, key_value, valid_from, lead(valid_from) OVER (PARTITION BY dimension, key_value ORDER BY valid_from NULLS FIRST) AS valid_to, "
    "url, browser, os FROM opened",
    sql.DAILY_VIEWS_CTE,
    "agents AS (SELECT DISTINCT user_agent FROM views WHERE user_agent IS NOT NULL)",
    sql.AGENT_LABELS_CTE,
    "latest AS (SELECT product_id, load_ts, current_url FROM daily_views WHERE product_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_id, load_ts ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1)",
    "merged AS (SELECT 'product' AS dimension, product_id AS key_value, NULL::TIMESTAMPTZ AS valid_from, url, NULL::VARCHAR AS browser, NULL::VARCHAR AS os FROM dw_dim_product "
    "UNION ALL SELECT 'product', product_id, load_ts, current_url, NULL, NULL FROM latest "
    "UNION ALL SELECT 'user_agent', user_agent, NULL, NULL, browser, os FROM dw_dim_user_agent "
    "UNION ALL SELECT DISTINCT 'user_agent', user_agent, load_ts, NULL, browser, os FROM daily_views JOIN agent_labels USING (user_agent))",
    "opened AS (SELECT * FROM merged WINDOW w AS (PARTITION BY dimension, key_value ORDER BY valid_from NULLS FIRST) "
    "QUALIFY row_number() OVER w = 1 OR row(url, browser, os) IS DISTINCT FROM lag(row(url, browser, os)) OVER w)",
)

HISTORIC = {"dim_product": "product", "dim_user_agent": "user_agent"}


def dimension_history(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Every value a product or user agent held, and when: the topic is merged day by day
    into the stored dimensions, and each change opens a version that is stored with it.

    Days that the warehouse has merged already add nothing."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "dimension-history"), Seed(folder))
    for number, (day, path) in enumerate(by_broker_day(inputs.records)):
        if warehouse.has_batch(number):
            continue
        views = batch_views(spark.read.parquet(path), fields=["product_id", "current_url", "time_stamp", "user_agent"]).persist()
        change, batch = warehouse.change(), StarBatch(views, inputs.rules)
        for name in HISTORIC:
            change.keep_history(name)
        merge_dimensions(change, batch, [*HISTORIC], end_of(day))
        change.commit(number)
        views.unpersist()
    out = None
    for name, dimension in HISTORIC.items():
        versions = warehouse.versions(name)
        values = [F.col(c) if c in versions.columns else F.lit(None).cast("string").alias(c) for c in ("url", "browser", "os")]
        rows = versions.select(F.lit(dimension).alias("dimension"), F.col(versions.columns[0]).alias("key_value"), "valid_from", "valid_to", *values)
        out = rows if out is None else out.unionByName(rows)
    return out


def load_days(warehouse: Warehouse, days: list[tuple[dt.date, str]], rules: list[Rule]) -> None:
    """Load one batch per day, in order.

    Most of a load is small jobs that leave cores idle, so the next day's payloads are parsed meanwhile."""
    pending = [(number, day, warehouse.spark.read.parquet(path)) for number, (day, path) in enumerate(days) if not warehouse.has_batch(number)]
    with ThreadPoolExecutor(1) as beside:
        parsed = beside.submit(write_views, pending[0][2]) if pending else None
        for (number, day, records), following in zip(pending, [*pending[1:], None]):
            views = parsed.result()
            if following:
                parsed = beside.submit(write_views, following[2])
            load_batch(warehouse, records, rules, number, end_of(day), views)


def _as_of_sql(stored: str, keys: str, values: str, daily: str) -> str:
    """A dimension after the loads kept: the newest daily row of each key, else the stored one."""
    return (
        f"(SELECT {keys}, {values} FROM (SELECT {keys}, {values}, NULL::TIMESTAMPTZ AS load_ts FROM {stored} UNION ALL {daily}) "
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY load_ts DESC NULLS LAST) = 1)"
    )


# Reference result of rollback_load, as DuckDB SQL over the stored tables.
ROLLBACK_LOAD_SQL = with_views(
    "SELECT f.*, p.url AS product_url, r.domain_name, a.browser, a.os, t.date, t.hour, t.day_of_week FROM facts f "
    "LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN referrers r ON r.referrer_url = f.referrer_url "
    f"LEFT JOIN labelled a ON a.user_agent = f.user_agent LEFT JOIN hours t ON t.date = {sql.utc_date('f.time_stamp')} AND t.hour = {sql.utc_hour('f.time_stamp')}",
    sql.DAILY_VIEWS_CTE,
    "kept AS (SELECT * FROM daily_views WHERE loaded_on < DATE '2026-05-11' - DATE '1970-01-01')",
    "agents AS (SELECT DISTINCT user_agent FROM kept WHERE user_agent IS NOT NULL)",
    sql.AGENT_LABELS_CTE,
    "products AS " + _as_of_sql("dw_dim_product", "product_id", "url", "(SELECT product_id, current_url, load_ts FROM kept WHERE product_id IS NOT NULL "
                                "QUALIFY row_number() OVER (PARTITION BY product_id, load_ts ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1)"),
    "referrers AS " + _as_of_sql("dw_dim_referrer", "referrer_url", "domain_name",
                                 "SELECT referrer_url, regexp_extract(referrer_url, 'https?://([^/]+)', 1), load_ts FROM kept WHERE referrer_url IS NOT NULL"),
    "labelled AS " + _as_of_sql("dw_dim_user_agent", "user_agent", "browser, os", "SELECT user_agent, browser, os, load_ts FROM kept JOIN agent_labels USING (user_agent)"),
    "hours AS " + _as_of_sql("dw_dim_time", "date, hour", "day_of_week",
                             f"SELECT {sql.utc_date()}, {sql.utc_hour()}, strftime({sql.utc_date()}, '%a'), load_ts FROM kept WHERE {sql.usable()}"),
    f"facts AS (SELECT {', '.join(FACT_COLUMNS)} FROM dw_fact_views UNION ALL "
    f"SELECT {', '.join(sql.OPTION_JSON if c == 'option' else c for c in FACT_EVENT_FIELDS)}, load_ts FROM kept)",
)


def rollback_load(spark: SparkSession, folder: str, undo_from: dt.date | str = "2026-05-11", warehouse_root: str | None = None) -> DataFrame:
    """Load the topic day by day, undo the loads of ``undo_from`` and later, and return
    the facts with their dimensions as then stored.

    Undoing goes back to the stored tables from before those loads, so overwritten
    dimension values return and added keys vanish; the loads can then be repeated."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "rollback"), Seed(folder))
    days = by_broker_day(inputs.records)
    load_days(warehouse, days, inputs.rules)
    warehouse.undo_from(sum(day < dt.date.fromisoformat(str(undo_from)) for day, _ in days))
    return facts_with_dimensions(warehouse)
