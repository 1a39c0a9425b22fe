"""Approximate aggregates.

Distinct counts use HyperLogLog sketches (Apache DataSketches, built into
Spark), which are exact while a sketch still lists its items and have about
1.6% relative standard error at ``lg_k = 12``.  Heavy hitters use mergeable
Misra-Gries summaries: each input partition keeps at most ``k`` counters, the
partition summaries are summed and reduced once more, and every estimate
undercounts its true count by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.session import materialize

HLL_LG_K = 12


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def heavy_hitter_summary(values: DataFrame, col: str, k: int) -> tuple[DataFrame, Column]:
    """Misra-Gries counters of the non-NULL values of ``col`` in one pass.

    Returns ((value, count) rows with count >= true count - N / (k + 1), and a
    scalar column holding the number of input rows, NULLs included).  Each
    partition emits at most ``k`` counters plus its row count; the merged
    counters are written once and reduced by their (k+1)-th largest count.
    """

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            summary = summary.add(batch[col].dropna().value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                # One Misra-Gries reduction: subtract the (k+1)-th largest counter.
                summary = summary - summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > 0]
        yield pd.DataFrame(
            {
                col: list(summary.index.astype(object)) + [None],
                "count": list(summary.values.astype("int64")) + [rows],
                "is_total": [False] * len(summary) + [True],
            }
        )

    partial = values.select(col).mapInPandas(per_partition, f"{col} string, count long, is_total boolean")
    summed = materialize(partial.groupBy("is_total", col).agg(F.sum("count").alias("count")))
    total = summed.where(F.col("is_total")).agg(F.sum("count")).scalar()
    counters = summed.where(~F.col("is_total")).select(col, "count")
    # Reduce the merged summary once more by its (k+1)-th largest counter.
    cut = F.coalesce(counters.orderBy(F.col("count").desc()).offset(k).limit(1).select("count").scalar(), F.lit(0))
    reduced = counters.select(col, (F.col("count") - cut).alias("count")).where(F.col("count") > 0)
    return reduced, total
