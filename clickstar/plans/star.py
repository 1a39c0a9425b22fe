"""The star schema of one load batch and its replay-safe load into a warehouse."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.user_agents import Rule
from clickstar.operators import dimensions, events, facts
from clickstar.schema import DIMENSION_ORDER
from clickstar.session import new_work_dir
from clickstar.sinks.warehouse import FACT_TABLE, LOAD_LOG, LOAD_LOG_SCHEMA, Change, Warehouse
from clickstar.sources.topic import spread


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def latest_broker_time(records: DataFrame) -> Column:
    """Default load time of a one-shot batch: the newest broker timestamp among
    its records.  It is fixed by the batch itself, so re-running the same batch
    writes identical rows."""
    return records.agg(F.max("timestamp")).scalar()


@dataclass
class StarBatch:
    """The five tables of one batch, all derived from the same de-duplicated views."""

    views: DataFrame
    rules: list[Rule]
    load_ts: object = None
    builders: dict = field(init=False)

    def __post_init__(self):
        self.builders = {
            "dim_time": lambda: dimensions.dim_time(self.views),
            "dim_product": lambda: dimensions.dim_product(self.views),
            "dim_referrer": lambda: dimensions.dim_referrer(self.views),
            "dim_user_agent": lambda: dimensions.dim_user_agent(self.views, self.rules),
        }

    @classmethod
    def from_records(cls, records: DataFrame, rules: list[Rule], load_ts=None) -> "StarBatch":
        return cls(events.batch_views(records), rules, load_ts)

    def dimension(self, name: str) -> DataFrame:
        return self.builders[name]()

    @cached_property
    def fact_views(self) -> DataFrame:
        return facts.fact_rows(self.views, self.load_ts)

    def tables(self) -> dict[str, DataFrame]:
        out = {name: self.dimension(name) for name in DIMENSION_ORDER}
        out[FACT_TABLE] = self.fact_views
        return out


#: Load time of a one-shot batch: the newest broker time of its records, so that re-running it writes identical rows.
NEWEST_RECORD = "newest record"


def merge_dimensions(change: Change, batch: StarBatch, names: list[str], load_ts=None) -> dict[str, int]:
    """Merge dimensions of a batch and return their row counts.  They don't depend on each
    other, and small merges leave most of a cluster idle, so they run side by side."""
    with ThreadPoolExecutor(len(names)) as pool:
        merges = {name: pool.submit(change.merge, name, batch.dimension(name), load_ts) for name in names}
        return {name: merge.result() for name, merge in merges.items()}


def write_views(records: DataFrame) -> DataFrame:
    """The de-duplicated views of a batch, written once in as few files as their size needs."""
    folder = new_work_dir(records.sparkSession, "load-views")
    events.batch_views(spread(records)).write.parquet(folder)
    return records.sparkSession.read.parquet(folder)


def load_batch(
    warehouse: Warehouse, records: DataFrame, rules: list[Rule], batch_id: int, load_ts=None, views: DataFrame | None = None
) -> bool:
    """Load one batch of topic records: merge the four dimensions, append the facts
    and log the batch, all visible in one step.  Returns False when the batch was
    already committed (a replay), in which case nothing is written.

    ``load_ts`` defaults to the time of the load.  ``views`` are those that ``write_views``
    has written for the records, if it has run already.  Each of the five tables reads only its
    columns of them; offsets are read a second time, without the payloads.
    """
    if warehouse.has_batch(batch_id):
        return False
    ranges = records.groupBy("partition").agg(
        F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset"),
        F.count("*").alias("n"), F.unix_micros(F.max("timestamp")).alias("newest")).orderBy("partition").collect()
    if load_ts == NEWEST_RECORD and ranges:
        load_ts = EPOCH + dt.timedelta(microseconds=max(r.newest for r in ranges))
    elif load_ts in (None, NEWEST_RECORD):
        load_ts = dt.datetime.now(dt.timezone.utc)
    views = write_views(records) if views is None else views
    n_views, change, batch = views.count(), warehouse.change(), StarBatch(views, rules, load_ts)
    with ThreadPoolExecutor(1) as beside:
        appended = beside.submit(change.append, FACT_TABLE, batch.fact_views)
        merged = merge_dimensions(change, batch, DIMENSION_ORDER, load_ts)
    row = (batch_id, [(r.partition, r.start_offset, r.end_offset) for r in ranges], sum(r.n for r in ranges), *merged.values(), n_views)
    log = warehouse.spark.createDataFrame([row], LOAD_LOG_SCHEMA.removesuffix(", loaded_at timestamp"))
    change.append(LOAD_LOG, log.withColumn("loaded_at", facts.load_time(load_ts)))
    change.commit(batch_id, appended.result())
    return True
