"""All five tables of one batch in a single result, for inspection and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.plans.inputs import Inputs
from clickstar.plans.star import StarBatch, latest_broker_time
from clickstar.session import materialize


def star_schema(spark: SparkSession, folder: str, load_ts=None) -> DataFrame:
    """The star schema of the topic as one batch: one row per table row, as
    (table_name, row_text) with the row as JSON text in table column order."""
    inputs = Inputs(spark, folder)
    load_ts = latest_broker_time(inputs.records) if load_ts is None else load_ts
    # The five tables share the batch's views: compute and write them once.
    tables = StarBatch(materialize(inputs.views()), inputs.rules, load_ts).tables()
    out = None
    for name, df in tables.items():
        rows = df.select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*df.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("row_text"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out
