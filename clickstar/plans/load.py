"""Batch jobs of the warehouse load: the five tables of a batch, the four
dimension merges, the full one-batch load, a resumed load and a date-range
backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.operators import dimensions, facts, offsets
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import NEWEST_RECORD, StarBatch, latest_broker_time, load_batch
from clickstar.plans.views_sql import with_views
from clickstar.schema import OPTION_FIELDS
from clickstar.session import materialize, new_work_dir
from clickstar.sinks.warehouse import FACT_TABLE, OPTION_TABLE, Seed, Warehouse


def _upsert_sql(stored: str, new_cte: str, keys: list[str], columns: list[str]) -> str:
    """Reference merge: the batch rows, plus the stored rows whose key the batch lacks."""
    match = " AND ".join(f"n.{k} = s.{k}" for k in keys)
    cols = ", ".join(columns)
    return with_views(
        f"SELECT {cols} FROM new_rows UNION ALL SELECT {', '.join('s.' + c for c in columns)} FROM {stored} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE {match})",
        *new_cte,
    )


def _load_time(inputs: Inputs, load_ts):
    return latest_broker_time(inputs.records) if load_ts is None else load_ts


# Reference result of fact_views_build, as DuckDB SQL over the stored tables.
FACT_VIEWS_BUILD_SQL = with_views("SELECT * FROM fact_rows")


def fact_views_build(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """Fact rows of the whole topic as one batch: one de-duplicated product view
    per event id, options as JSON text and ``inserted_at`` = ``load_ts``
    (default: the newest broker time of the batch)."""
    inputs = Inputs(spark, folder)
    return facts.fact_rows(inputs.views(), _load_time(inputs, load_ts))


# Reference result of dim_time_build, as DuckDB SQL over the stored tables.
DIM_TIME_BUILD_SQL = with_views(
    f"SELECT DISTINCT {sql.utc_date()} AS date, {sql.utc_hour()} AS hour, "
    f"strftime({sql.utc_date()}, '%a') AS day_of_week FROM batch_views WHERE {sql.usable()}"
)


def dim_time_build(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension of the batch: observed UTC (date, hour) with the weekday."""
    inputs = Inputs(spark, folder)
    return dimensions.dim_time(inputs.views(fields=["time_stamp"]))


# Reference result of dim_product_build, as DuckDB SQL over the stored tables.
DIM_PRODUCT_BUILD_SQL = with_views(
    "SELECT product_id, current_url AS url FROM batch_views WHERE product_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1"
)


def dim_product_build(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of the batch: url of each product's latest view."""
    inputs = Inputs(spark, folder)
    return dimensions.dim_product(inputs.views(fields=["product_id", "current_url", "time_stamp"]))


# Reference result of dim_referrer_build, as DuckDB SQL over the stored tables.
DIM_REFERRER_BUILD_SQL = with_views(
    "SELECT DISTINCT referrer_url, regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name "
    "FROM batch_views WHERE referrer_url IS NOT NULL"
)


def dim_referrer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer dimension of the batch: distinct referrer URLs with their domain."""
    inputs = Inputs(spark, folder)
    return dimensions.dim_referrer(inputs.views(fields=["referrer_url"]))


# Reference result of dim_user_agent_build, as DuckDB SQL over the stored tables.
DIM_USER_AGENT_BUILD_SQL = with_views("SELECT * FROM agent_labels", sql.DIM_USER_AGENT_CTE)


def dim_user_agent_build(spark: SparkSession, folder: str) -> DataFrame:
    """User-agent dimension of the batch: distinct agents with browser and OS."""
    return Inputs(spark, folder).agents()


def _upsert(spark: SparkSession, folder: str, name: str, warehouse_root: str | None) -> DataFrame:
    inputs = Inputs(spark, folder)
    batch = StarBatch(inputs.views(), inputs.rules)
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "upsert-" + name), Seed(folder))
    change = warehouse.change()
    change.merge(name, materialize(batch.dimension(name)))
    change.commit()
    return warehouse.dimension(name)


# Reference result of upsert_dim_time, as DuckDB SQL over the stored tables.
UPSERT_DIM_TIME_SQL = _upsert_sql(
    "dw_dim_time",
    [f"new_rows AS (SELECT DISTINCT {sql.utc_date()} AS date, {sql.utc_hour()} AS hour, "
     f"strftime({sql.utc_date()}, '%a') AS day_of_week FROM batch_views WHERE {sql.usable()})"],
    ["date", "hour"], ["date", "hour", "day_of_week"],
)


def upsert_dim_time(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the batch's time dimension into the stored one and return the result."""
    return _upsert(spark, folder, "dim_time", warehouse_root)


# Reference result of upsert_dim_product, as DuckDB SQL over the stored tables.
UPSERT_DIM_PRODUCT_SQL = _upsert_sql(
    "dw_dim_product",
    ["new_rows AS (SELECT product_id, current_url AS url FROM batch_views WHERE product_id IS NOT NULL "
     "QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY time_stamp DESC NULLS LAST, _id DESC NULLS LAST) = 1)"],
    ["product_id"], ["product_id", "url"],
)


def upsert_dim_product(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the batch's product dimension (NULL urls included) into the stored one."""
    return _upsert(spark, folder, "dim_product", warehouse_root)


# Reference result of upsert_dim_referrer, as DuckDB SQL over the stored tables.
UPSERT_DIM_REFERRER_SQL = _upsert_sql(
    "dw_dim_referrer",
    ["new_rows AS (SELECT DISTINCT referrer_url, regexp_extract(referrer_url, 'https?://([^/]+)', 1) AS domain_name "
     "FROM batch_views WHERE referrer_url IS NOT NULL)"],
    ["referrer_url"], ["referrer_url", "domain_name"],
)


def upsert_dim_referrer(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the batch's referrer dimension into the stored one."""
    return _upsert(spark, folder, "dim_referrer", warehouse_root)


# Reference result of upsert_dim_user_agent, as DuckDB SQL over the stored tables.
UPSERT_DIM_USER_AGENT_SQL = _upsert_sql(
    "dw_dim_user_agent",
    [sql.DIM_USER_AGENT_CTE, "new_rows AS (SELECT * FROM agent_labels)"],
    ["user_agent"], ["user_agent", "browser", "os"],
)


def upsert_dim_user_agent(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Merge the batch's user-agent dimension into the stored one."""
    return _upsert(spark, folder, "dim_user_agent", warehouse_root)


# Reference result of star_load_batch, as DuckDB SQL over the stored tables.
STAR_LOAD_BATCH_SQL = with_views(
    f"SELECT {sql.FACT_COLUMN_LIST} FROM dw_fact_views UNION ALL SELECT {sql.FACT_COLUMN_LIST} FROM fact_rows"
)


def star_load_batch(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    batch_id: int = 0,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Load the whole topic as one batch into a warehouse seeded from the stored
    tables, and return the fact table afterwards (old rows plus the new ones).

    Dimensions and facts become visible together.  Loading the same batch id again
    writes nothing.
    """
    inputs = Inputs(spark, folder)
    root = warehouse_root or new_work_dir(spark, "star-load")
    warehouse = Warehouse(spark, root, Seed(folder))
    load_batch(warehouse, inputs.records, inputs.rules, batch_id, NEWEST_RECORD if load_ts is None else load_ts)
    return warehouse.facts()


def load_pending(warehouse: Warehouse, inputs: Inputs, load_ts=None, batch_id: int | None = None) -> None:
    """Load, as one batch, the records that neither the commit log of the inputs nor
    that of the warehouse covers.  By default the batch takes the next free id."""
    log = inputs.table("load_batches")
    log = log.unionByName(warehouse.batch_log().select(*log.columns))
    if batch_id is None:
        last, own = log.agg(F.max("batch_id")).first()[0], warehouse.snapshot()["last_batch"]
        batch_id = 1 + max(int(x) for x in (last, own, -1) if x is not None)
    if not warehouse.has_batch(batch_id):
        pending = materialize(offsets.records_not_done(inputs.records, log))
        load_batch(warehouse, pending, inputs.rules, batch_id, NEWEST_RECORD if load_ts is None else load_ts)


# Reference result of resume_after_stop, as DuckDB SQL over the stored tables.
PENDING_RECORDS_CTE = (
    "WITH pending_records AS (SELECT * FROM topic_records t WHERE NOT EXISTS ("
    "SELECT 1 FROM load_batches b WHERE b.status = 'committed' AND b.\"partition\" = t.\"partition\" "
    "AND t.\"offset\" >= b.start_offset AND t.\"offset\" < b.end_offset)), "
)
RESUME_AFTER_STOP_SQL = PENDING_RECORDS_CTE + with_views("SELECT * FROM fact_rows", source="pending_records")[len("WITH "):]


def resume_after_stop(
    spark: SparkSession,
    folder: str,
    load_ts=None,
    batch_id: int | None = None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Resume a stopped load: load, as one batch, exactly the records that no
    committed batch covered, record that batch as committed, and return the facts
    it appended.

    Both the commit log of the stopped run and that of the warehouse count, so
    resuming again into the same ``warehouse_root`` loads what has arrived since."""
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "resume"), Seed(folder))
    load_pending(warehouse, Inputs(spark, folder), load_ts, batch_id)
    return warehouse.appended_facts()


# Reference result of reload_date_range, as DuckDB SQL over the stored tables.
RELOAD_DATE_RANGE_SQL = with_views(
    f"SELECT {sql.FACT_COLUMN_LIST} FROM dw_fact_views "
    f"WHERE NOT coalesce({sql.utc_date()} BETWEEN DATE '2026-05-02' AND DATE '2026-05-08', false) "
    f"UNION ALL SELECT {sql.FACT_COLUMN_LIST} FROM fact_rows "
    f"WHERE coalesce({sql.utc_date()} BETWEEN DATE '2026-05-02' AND DATE '2026-05-08', false)"
)


def reload_date_range(
    spark: SparkSession,
    folder: str,
    from_date: dt.date | str = "2026-05-02",
    to_date: dt.date | str = "2026-05-08",
    load_ts=None,
    warehouse_root: str | None = None,
) -> DataFrame:
    """Backfill event days ``from_date``..``to_date`` (UTC, inclusive): the stored
    facts of those days are replaced by the facts rebuilt from the topic, and the
    fact table is returned.  Facts are stored by day, so the files of other days, and
    of rows without a usable day, stay as they are."""
    inputs = Inputs(spark, folder)
    first = dt.date.fromisoformat(str(from_date))
    last = dt.date.fromisoformat(str(to_date))
    # The days as one range of epoch seconds: a plain comparison on time_stamp
    # instead of a date computed per row.
    lo_s = (first - dt.date(1970, 1, 1)).days * epochs.SECONDS_PER_DAY
    hi_s = ((last - dt.date(1970, 1, 1)).days + 1) * epochs.SECONDS_PER_DAY - 1
    rebuilt = facts.fact_rows(inputs.views(), _load_time(inputs, load_ts)).where(F.col("time_stamp").between(lo_s, hi_s))
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "fact-reload"), Seed(folder))
    change = warehouse.change()
    change.rewrite(FACT_TABLE, rebuilt, [str(first + dt.timedelta(days=n)) for n in range((last - first).days + 1)])
    change.commit()
    return warehouse.facts()


# Reference result of fact_views_partitioned_export, as DuckDB SQL over the stored tables.
FACT_VIEWS_PARTITIONED_EXPORT_SQL = with_views(
    f"SELECT *, {sql.utc_date()} AS event_date FROM fact_rows"
)


# Largest number of rows in one exported file.
MAX_ROWS_PER_FILE = 1_000_000


def fact_views_partitioned_export(
    spark: SparkSession, folder: str, load_ts=None, out_dir: str | None = None
) -> DataFrame:
    """Write the batch's fact rows as Parquet partitioned by UTC event day and
    return them as read back (the 15 fact columns plus ``event_date``).  A re-run
    overwrites the folder.

    Rows are rebalanced by day, so a day gives few files and a large one is split
    over several tasks; files are capped at ``MAX_ROWS_PER_FILE``."""
    dated = fact_views_build(spark, folder, load_ts).withColumn("event_date", epochs.utc_date(F.col("time_stamp")))
    out = out_dir or new_work_dir(spark, "fact-export")
    (
        dated.hint("rebalance", "event_date")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", str(MAX_ROWS_PER_FILE))
        .partitionBy("event_date")
        .parquet(out)
    )
    return spark.read.schema(dated.schema).parquet(out)


# Reference result of fact_view_options, as DuckDB SQL over the stored tables.
FACT_VIEW_OPTIONS_SQL = with_views(
    "SELECT _id, CAST(i AS INTEGER) AS position, option[i].option_label AS option_label, "
    "option[i].option_id AS option_id, option[i].value_label AS value_label, option[i].value_id AS value_id "
    "FROM (SELECT * FROM batch_views WHERE len(option) > 0) v, LATERAL range(1, len(v.option) + 1) AS r(i)"
)


def fact_view_options(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Bridge table: one row per element of each fact view's option array, with
    its 1-based position; stored in the warehouse next to the facts."""
    views = Inputs(spark, folder).views(fields=["_id", "option"])
    bridge = views.select(
        "_id", F.posexplode(F.col("option")).alias("pos", "element")
    ).select(
        "_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col("element." + f).alias(f) for f in OPTION_FIELDS],
    )
    warehouse = Warehouse(spark, warehouse_root or new_work_dir(spark, "fact-view-options"), Seed(folder))
    change = warehouse.change()
    change.rewrite(OPTION_TABLE, bridge)
    change.commit()
    return warehouse.read(OPTION_TABLE)
