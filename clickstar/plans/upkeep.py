"""Upkeep of a stored warehouse: single steps, and the nightly run of all of them.

Each step replaces only the stored parts that it changes, and does nothing when it
finds nothing to do, so a run repeated after a crash ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.functions.urls import referrer_domain
from clickstar.functions.user_agents import Rule
from clickstar.operators import dimensions
from clickstar.operators.events import first_per_key
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.load import PENDING_RECORDS_CTE, load_pending
from clickstar.plans.views_sql import with_views
from clickstar.schema import FACT_COLUMNS
from clickstar.session import materialize, new_work_dir
from clickstar.sinks.warehouse import FACT_TABLE, Seed, Warehouse, part_of


def drop_repeated_facts(warehouse: Warehouse) -> None:
    """Keep one fact per non-NULL event id: the earliest load, then the least row in
    column order.  Only days that hold a repeated id are written again."""
    change = warehouse.change()
    known = change.read(FACT_TABLE).where("_id IS NOT NULL")
    repeated = known.groupBy("_id").agg(F.count("*").alias("n")).where("n > 1")
    days = [r.day for r in known.join(repeated, "_id", "left_semi").select(part_of(FACT_TABLE).alias("day")).distinct().collect()]
    if days:
        facts = change.read(FACT_TABLE, days)
        order = {f"_o_{c}": F.col(c) for c in ["inserted_at", *[c for c in FACT_COLUMNS if c != "inserted_at"]]}
        kept = first_per_key(facts.where("_id IS NOT NULL").withColumns(order), keys="_id", order=tuple(order))
        change.rewrite(FACT_TABLE, kept.select(*FACT_COLUMNS).unionByName(facts.where("_id IS NULL")), days)
    change.commit()


def relabel_agents(warehouse: Warehouse, rules: list[Rule]) -> DataFrame:
    """Give every stored agent its labels by ``rules``; returns the agents whose labels changed."""
    return _renew(warehouse, "dim_user_agent", lambda stored: dimensions.label_agents(stored.select("user_agent"), rules))


def renew_domains(warehouse: Warehouse) -> DataFrame:
    """Give every stored referrer its domain by the current rule; returns the referrers whose domain changed."""
    return _renew(warehouse, "dim_referrer", lambda stored: stored.select("referrer_url", referrer_domain(F.col("referrer_url")).alias("domain_name")))


def _renew(warehouse: Warehouse, name: str, renewed) -> DataFrame:
    change = warehouse.change()
    # The files read here stay, so the report can still compare with them after the change.
    old = change.read(name)
    key, *values = old.columns
    new = renewed(old)
    compared = old.select(key, *[F.col(c).alias(f"old_{c}") for c in values]).join(new.withColumnsRenamed({c: f"new_{c}" for c in values}), key)
    differs = ~F.struct(*[f"old_{c}" for c in values]).eqNullSafe(F.struct(*[f"new_{c}" for c in values]))
    changed = materialize(compared.where(differs))
    change.merge(name, changed.select(key, *[F.col(f"new_{c}").alias(c) for c in values]))
    change.commit()
    return changed


def facts_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Every stored fact with the attributes of its product, referrer, agent and hour;
    they are NULL where the dimension has no such row."""
    state = warehouse.snapshot()["tables"]
    ts = F.col("time_stamp")
    hours = warehouse.read("dim_time", state).withColumn("_hour", F.struct("date", "hour"))
    return (
        warehouse.read(FACT_TABLE, state)
        .join(warehouse.read("dim_product", state).withColumnRenamed("url", "product_url"), "product_id", "left")
        .join(warehouse.read("dim_referrer", state), "referrer_url", "left")
        .join(warehouse.read("dim_user_agent", state), "user_agent", "left")
        .withColumn("_hour", F.struct(epochs.utc_date(ts).alias("date"), epochs.utc_hour(ts).alias("hour")))
        .join(hours, "_hour", "left")
        .select(*FACT_COLUMNS, "product_url", "domain_name", "browser", "os", "date", "hour", "day_of_week")
    )


# Reference result of warehouse_nightly_run, as DuckDB SQL over the stored tables.
WAREHOUSE_NIGHTLY_RUN_SQL = PENDING_RECORDS_CTE + with_views(
    "SELECT f.*, p.url AS product_url, r.domain_name, a.browser, a.os, t.date, t.hour, t.day_of_week FROM kept f "
    "LEFT JOIN products p ON p.product_id = f.product_id LEFT JOIN referrers r ON r.referrer_url = f.referrer_url "
    f"LEFT JOIN agent_labels a ON a.user_agent = f.user_agent LEFT JOIN hours t ON t.date = {sql.utc_date('f.time_stamp')} AND t.hour = {sql.utc_hour('f.time_stamp')}",
    "new_products AS (SELECT product_id, current_url AS url FROM batch_views WHERE product_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1)",
    "products AS (FROM new_products UNION ALL SELECT product_id, url FROM dw_dim_product WHERE product_id NOT IN (SELECT product_id FROM new_products))",
    f"new_hours AS (SELECT DISTINCT {sql.utc_date()} AS date, {sql.utc_hour()} AS hour, strftime({sql.utc_date()}, '%a') AS day_of_week FROM batch_views WHERE {sql.usable()})",
    "hours AS (FROM new_hours UNION ALL SELECT date, hour, day_of_week FROM dw_dim_time WHERE (date, hour) NOT IN (SELECT (date, hour) FROM new_hours))",
    "referrers AS (SELECT referrer_url, regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name FROM "
    "(SELECT referrer_url FROM dw_dim_referrer UNION SELECT referrer_url FROM batch_views WHERE referrer_url IS NOT NULL))",
    "agents AS (SELECT user_agent FROM dw_dim_user_agent UNION SELECT user_agent FROM batch_views WHERE user_agent IS NOT NULL)",
    sql.AGENT_LABELS_CTE,
    f"facts AS (SELECT {sql.FACT_COLUMN_LIST} FROM dw_fact_views UNION ALL SELECT {sql.FACT_COLUMN_LIST} FROM fact_rows)",
    f"kept AS (SELECT {', '.join(FACT_COLUMNS)} FROM facts QUALIFY _id IS NULL OR row_number() OVER (PARTITION BY _id ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in ["inserted_at", *[c for c in FACT_COLUMNS if c != "inserted_at"]]) + ") = 1)",
    source="pending_records",
)[len("WITH "):]


def warehouse_nightly_run(spark: SparkSession, folder: str, load_ts=None, warehouse_root: str | None = None) -> DataFrame:
    """Load what no earlier run has loaded, drop repeated facts, renew agent labels and
    referrer domains, and return the facts with their dimensions as then stored.

    The first run starts from the stored tables of ``folder``; later ones on the same
    ``warehouse_root`` go on from what it has stored."""
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "nightly"), Seed(folder))
    load_pending(warehouse, inputs, load_ts)
    drop_repeated_facts(warehouse)
    relabel_agents(warehouse, inputs.rules)
    renew_domains(warehouse)
    return facts_with_dimensions(warehouse)
