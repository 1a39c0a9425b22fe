"""Session reports: device sessions, co-viewed pairs, product groups and a
per-device activity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions import epochs
from clickstar.operators import sessions as ops
from clickstar.plans import views_sql as sql
from clickstar.plans.inputs import Inputs
from clickstar.plans.views_sql import with_views
from clickstar.session import materialize


# Sessions of the batch's views in plain SQL: a view more than gap seconds after
# the previous view of its device opens a session.
def session_ctes(views: str = "batch_views") -> tuple[str, ...]:
    """Common table expressions of the sessions over the view CTE ``views``."""
    return (
        f"timed AS (SELECT device_id, product_id, time_stamp AS t FROM {views} WHERE device_id IS NOT NULL AND "
        + sql.usable() + ")",
        "marked AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800 THEN 1 ELSE 0 END AS opens "
        "FROM timed WINDOW w AS (PARTITION BY device_id ORDER BY t))",
        "numbered AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM marked)",
        "session_rows AS (SELECT device_id, sid, min(t) AS t0, max(t) AS t1, count(*) AS n_views, "
        "count(DISTINCT product_id) AS n_products FROM numbered GROUP BY device_id, sid)",
        "pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_sessions FROM "
        "(SELECT DISTINCT device_id, sid, product_id FROM numbered WHERE product_id IS NOT NULL) a JOIN "
        "(SELECT DISTINCT device_id, sid, product_id FROM numbered WHERE product_id IS NOT NULL) b "
        "ON a.device_id = b.device_id AND a.sid = b.sid AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 2)",
    )


_SESSION_CTES = session_ctes()


def _device_views(inputs: Inputs) -> DataFrame:
    """Views with a device: (device_id, product_id, time_stamp), written once
    because every session job reads them more than once."""
    views = inputs.views(fields=["device_id", "product_id", "time_stamp"])
    return materialize(views.where(F.col("device_id").isNotNull()).select("device_id", "product_id", "time_stamp"))


def _timed(device_views: DataFrame) -> DataFrame:
    ts = F.col("time_stamp")
    return device_views.where(epochs.usable(ts)).select("device_id", "product_id", ts.alias("t"))


def _timed_device_views(inputs: Inputs) -> DataFrame:
    return _timed(_device_views(inputs))


# Reference result of device_sessions, as DuckDB SQL over the stored tables.
DEVICE_SESSIONS_SQL = with_views(
    "SELECT device_id, make_timestamptz(t0 * 1000000) AS session_start, make_timestamptz(t1 * 1000000) AS session_end, "
    "n_views, n_products FROM session_rows",
    *_SESSION_CTES,
)


def device_sessions(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Each device's views split into sessions separated by more than ``gap_s`` seconds."""
    return ops.sessions(ops.assign_sessions(_timed_device_views(Inputs(spark, folder)), gap_s))


# Reference result of co_viewed_product_pairs, as DuckDB SQL over the stored tables.
CO_VIEWED_PRODUCT_PAIRS_SQL = with_views("SELECT * FROM pairs", *_SESSION_CTES)


def co_viewed_product_pairs(spark: SparkSession, folder: str, min_sessions: int = 2, gap_s: int = 1800) -> DataFrame:
    """Pairs of products viewed together in at least ``min_sessions`` sessions."""
    assigned = ops.assign_sessions(_timed_device_views(Inputs(spark, folder)), gap_s)
    return ops.co_viewed_pairs(assigned, min_sessions)


# Reference result of product_co_view_groups, as DuckDB SQL over the stored tables.
PRODUCT_CO_VIEW_GROUPS_SQL = (
    with_views(
        "SELECT node AS product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM ("
        "SELECT node, min(label) AS group_id FROM reach GROUP BY node)",
        *_SESSION_CTES,
        "edges AS (SELECT product_a AS u, product_b AS v FROM pairs UNION ALL SELECT product_b, product_a FROM pairs)",
        "reach(node, label) AS (SELECT u, u FROM edges UNION SELECT e.v, r.label FROM reach r JOIN edges e ON e.u = r.node)",
    ).replace("WITH ", "WITH RECURSIVE ", 1)
)


def product_co_view_groups(spark: SparkSession, folder: str, min_sessions: int = 2, gap_s: int = 1800) -> DataFrame:
    """Clusters of products connected by co-view pairs: the least product id of
    each product's cluster and the cluster's size."""
    assigned = ops.assign_sessions(_timed_device_views(Inputs(spark, folder)), gap_s)
    pairs = ops.linking_pairs(assigned, min_sessions)
    comp = ops.connected_components(pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")))
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "group_id").select(F.col("node").alias("product_id"), "group_id", "group_size")


# Reference result of device_activity_summary, as DuckDB SQL over the stored tables.
DEVICE_ACTIVITY_SUMMARY_SQL = with_views(
    f"SELECT v.device_id, count(*) AS n_views, count(DISTINCT v.product_id) AS n_products, "
    f"min({sql.instant('v.time_stamp')}) AS first_view, max({sql.instant('v.time_stamp')}) AS last_view, "
    "coalesce(any_value(s.n_sessions), 0) AS n_sessions FROM batch_views v LEFT JOIN (SELECT device_id, count(*) AS n_sessions "
    "FROM session_rows GROUP BY 1) s ON s.device_id = v.device_id WHERE v.device_id IS NOT NULL GROUP BY v.device_id",
    *_SESSION_CTES,
)


def device_activity_summary(spark: SparkSession, folder: str, gap_s: int = 1800) -> DataFrame:
    """Per device: views, distinct products, first and last usable view, sessions."""
    views = _device_views(Inputs(spark, folder))
    instant = epochs.instant(F.col("time_stamp"))
    stats = views.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("product_id").alias("n_products"),
        F.min(instant).alias("first_view"),
        F.max(instant).alias("last_view"),
    )
    per_device = ops.sessions(ops.assign_sessions(_timed(views), gap_s)).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_sessions")
    )
    return stats.join(per_device, "device_id", "left").select(
        "device_id", "n_views", "n_products", "first_view", "last_view",
        F.coalesce(F.col("n_sessions"), F.lit(0)).alias("n_sessions"),
    )
