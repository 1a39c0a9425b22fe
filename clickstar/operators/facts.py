"""The fact table of product views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.options import options_json
from clickstar.schema import FACT_COLUMNS

LoadTime = dt.datetime | str | Column | None


def load_time(value: LoadTime) -> Column:
    """The load time as a TIMESTAMP column: a given instant (naive datetimes and
    strings are read as UTC), or the time of the write when ``value`` is None."""
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    return load_time(dt.datetime.fromisoformat(str(value).strip()))


def fact_rows(batch_views: DataFrame, load_ts: LoadTime = None) -> DataFrame:
    """Fact rows from de-duplicated views: the 15 fact columns in table order,
    options as JSON text and one ``inserted_at`` for the whole batch."""
    return batch_views.withColumns(
        {"option": options_json(F.col("option")), "inserted_at": load_time(load_ts)}
    ).select(*FACT_COLUMNS)
