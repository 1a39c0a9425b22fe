"""Keyed merge of a dimension batch into a stored dimension (SCD type 1)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace the rows of ``target`` with the same key;
    other target rows stay unchanged and nothing is deleted.

    Keys compare as exact values.  Repeating the merge with the same updates
    gives the same table, and empty updates leave the target as it is.  Planned
    as a left anti join plus a union: both sides shuffle once on the key, or the
    updates are broadcast when the adaptive planner measures them small.
    """
    columns = target.columns
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*columns))
