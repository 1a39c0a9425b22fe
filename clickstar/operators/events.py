"""Product views of a batch: the event filter and the per-batch de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.parse import parse_records
from clickstar.schema import FACT_EVENT_FIELDS, VIEW_EVENT_TYPE


def only_event_type(events: DataFrame, event_type: str = VIEW_EVENT_TYPE) -> DataFrame:
    """Rows whose ``collection`` equals ``event_type`` exactly (case and blanks count)."""
    return events.where(F.col("collection") == F.lit(event_type))


def may_have_type(value: Column, event_type: str) -> Column:
    """False for payloads that cannot be of a type, told without parsing: the type stands
    in the text as it is, unless a backslash hides some of its characters."""
    return F.contains(value, F.lit(event_type.encode())) | F.contains(value, F.lit(b"\\"))


def first_per_key(
    rows: DataFrame, keys: str | list[str] = "_id", order: tuple[str, ...] = ("partition", "offset")
) -> DataFrame:
    """One row per ``keys`` value: the one with the lowest ``order``.

    NULL is an ordinary key value, so all NULL-keyed rows collapse into one.
    Planned as a partial and a final aggregate, so a hot key (or the NULL
    group) is reduced to one row per input partition before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(packed, F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select(*keys, *[F.col("_row." + c).alias(c) for c in others])
        .select(*rows.columns)
    )


def views(records: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Parsed product-detail views, before de-duplication.

    The filter runs before de-duplication, so an event of another type that
    shares an ``_id`` can never displace a view.
    """
    fields = FACT_EVENT_FIELDS if fields is None else fields
    keep = ["partition", "offset"] if keep is None else keep
    parse_fields = list(dict.fromkeys([*fields, "collection"]))
    likely = records.where(may_have_type(F.col("value"), VIEW_EVENT_TYPE))
    parsed = parse_records(likely, keep=keep, fields=parse_fields)
    return only_event_type(parsed).select(*keep, *fields)


def batch_views(records: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """De-duplicated views of one batch: one per ``_id``, the lowest (partition, offset).

    The result keeps ``partition`` and ``offset`` of the surviving record.
    """
    keep = ["partition", "offset"] if keep is None else list(dict.fromkeys(["partition", "offset", *keep]))
    fields = FACT_EVENT_FIELDS if fields is None else list(dict.fromkeys(["_id", *fields]))
    return first_per_key(views(records, fields=fields, keep=keep))
