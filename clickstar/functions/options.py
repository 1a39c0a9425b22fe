"""The product option array of a view."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def options_json(option: Column) -> Column:
    """Compact JSON text of the option array: members in schema order, NULL
    members omitted (an all-NULL element is {}), [] for an empty array and NULL
    for a NULL array."""
    return F.to_json(option, {"ignoreNullFields": "true"})
