"""The streaming warehouse load.

Each micro-batch of topic records is parsed, filtered to product views,
de-duplicated within the batch and loaded: the four dimensions are merged and the
facts appended in one step (see :func:`clickstar.plans.star.load_batch`).
The checkpoint records which offsets each batch covered; a batch replayed after
a restart finds its facts already committed and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickstar.functions.user_agents import Rule
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.star import load_batch
from clickstar.plans.views_sql import with_views
from clickstar.session import new_work_dir
from clickstar.sinks.warehouse import Seed, Warehouse
from clickstar.sources.topic import stream_records
from clickstar.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER, arriving_by_day, run_until_caught_up, with_trigger


def start_star_load(
    records: DataFrame,
    warehouse: Warehouse,
    rules: list[Rule],
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    first_batch_id: int = 0,
) -> StreamingQuery:
    """Start the load of a record stream into ``warehouse``.

    ``trigger`` defaults to one micro-batch every 30 seconds until stopped; use
    ``"available-now"`` to catch up once and stop.  Warehouse batch ids are
    ``first_batch_id`` plus the stream's own batch id, so a new stream (a new
    checkpoint) loading into the same warehouse must start above its last batch.
    The load time of each batch is the time of its write.  What each batch read and
    wrote stands in the warehouse's load log.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        load_batch(warehouse, batch, rules, first_batch_id + batch_id, load_ts=None)

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def stream_star_load(
    spark: SparkSession,
    folder: str,
    warehouse_root: str | None = None,
    trigger: str | None = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the topic files of ``folder`` into a warehouse seeded from its
    stored tables, catching up once, and return the appended fact rows."""
    inputs = Inputs(spark, folder)
    root = warehouse_root or new_work_dir(spark, "stream-star-load")
    warehouse = Warehouse(spark, root + "/warehouse", Seed(folder))
    query = start_star_load(
        stream_records(spark, folder, max_files_per_trigger=max_files_per_trigger),
        warehouse, inputs.rules, root + "/checkpoint", trigger,
    )
    run_until_caught_up(query)
    return warehouse.loaded_facts()


# Reference result of load_batch_audit_trail without loaded_at, as DuckDB SQL over the stored tables.
LOAD_BATCH_AUDIT_TRAIL_SQL = with_views(
    "SELECT row_number() OVER (ORDER BY loaded_on) - 1 AS batch_id, offset_ranges, n_records, coalesce(n_dim_time, 0) AS n_dim_time, "
    "coalesce(n_dim_product, 0) AS n_dim_product, coalesce(n_dim_referrer, 0) AS n_dim_referrer, coalesce(n_dim_user_agent, 0) AS n_dim_user_agent, "
    "coalesce(n_fact_views, 0) AS n_fact_views FROM read_records LEFT JOIN written USING (loaded_on)",
    sql.DAILY_VIEWS_CTE,
    'ranges AS (SELECT CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) AS loaded_on, "partition", min("offset") AS start_offset, '
    'max("offset") + 1 AS end_offset, count(*) AS n FROM topic_records GROUP BY ALL)',
    "read_records AS (SELECT loaded_on, list(struct_pack(\"partition\", start_offset, end_offset) ORDER BY \"partition\") AS offset_ranges, "
    "CAST(sum(n) AS BIGINT) AS n_records FROM ranges GROUP BY loaded_on)",
    f"written AS (SELECT loaded_on, count(DISTINCT CASE WHEN {sql.usable()} THEN row({sql.utc_date()}, {sql.utc_hour()}) END) AS n_dim_time, "
    "count(DISTINCT product_id) AS n_dim_product, count(DISTINCT referrer_url) AS n_dim_referrer, count(DISTINCT user_agent) AS n_dim_user_agent, "
    "count(*) AS n_fact_views FROM daily_views GROUP BY loaded_on)",
)


def load_batch_audit_trail(spark: SparkSession, folder: str, warehouse_root: str | None = None) -> DataFrame:
    """Stream the topic into an empty warehouse, one micro-batch per UTC date of the
    broker timestamp, and return the log that the load wrote: per batch its offsets, the
    rows written to each table and the load time.

    The stream stops after each date and goes on from its checkpoint with the next."""
    inputs = Inputs(spark, folder)
    root = warehouse_root or new_work_dir(spark, "audit-trail")
    warehouse = Warehouse(spark, root + "/warehouse")
    for _, records in arriving_by_day(inputs.records, root + "/topic"):
        run_until_caught_up(start_star_load(records, warehouse, inputs.rules, root + "/checkpoint", AVAILABLE_NOW))
    return warehouse.load_log()
