"""Browsing sessions of devices, co-viewed product pairs and product groups.

A session is a maximal run of a device's views in which each view comes at
most ``gap_s`` seconds after the previous one.  Sessions are found without
ever sorting one device's whole history in one task: views are sorted inside
fixed time chunks of a device, and session starts are carried across chunks
through a per-chunk summary (one row per device and chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.operators.components import components
from clickstar.session import materialize

# Width of the time chunks that bound each sort group of one device.
CHUNK_S = 3600


def assign_sessions(views: DataFrame, gap_s: int = 1800, chunk_s: int = CHUNK_S) -> DataFrame:
    """Add ``session_start`` (epoch seconds) to views with ``device_id`` and ``t``
    (usable epoch seconds, not NULL)."""
    t = F.col("t")
    chunked = views.withColumn("_chunk", F.floor(t / F.lit(chunk_s)).cast("long"))
    w_in = Window.partitionBy("device_id", "_chunk").orderBy("t")
    prev = F.lag("t").over(w_in)
    # A view after a gap inside its chunk starts a session there.
    inner_break = F.when(prev.isNotNull() & (t - prev > F.lit(gap_s)), t)
    marked = chunked.withColumn("_break", inner_break).withColumn(
        "_last_break", F.max("_break").over(w_in.rowsBetween(Window.unboundedPreceding, 0))
    )
    summary = marked.groupBy("device_id", "_chunk").agg(
        F.min("t").alias("_lo"), F.max("t").alias("_hi"), F.max("_break").alias("_chunk_break")
    )
    w_chunks = Window.partitionBy("device_id").orderBy("_chunk")
    prev_hi = F.lag("_hi").over(w_chunks)
    opens = prev_hi.isNull() | (F.col("_lo") - prev_hi > F.lit(gap_s))
    # The session in effect at the end of a chunk starts at its last inner
    # break, else at its first view if that opens a session, else earlier.
    marker = F.coalesce(F.col("_chunk_break"), F.when(opens, F.col("_lo")))
    carried = (
        summary.withColumn("_opens", opens)
        .withColumn("_marker", marker)
        .withColumn(
            "_prev_marker",
            F.last("_marker", ignorenulls=True).over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            "device_id", "_chunk",
            F.when(F.col("_opens"), F.col("_lo")).otherwise(F.col("_prev_marker")).alias("_start_at_lo"),
        )
    )
    return (
        marked.join(carried, ["device_id", "_chunk"])
        .withColumn("session_start", F.coalesce(F.col("_last_break"), F.col("_start_at_lo")))
        .drop("_chunk", "_break", "_last_break", "_start_at_lo")
    )


def sessions(assigned: DataFrame) -> DataFrame:
    """One row per (device, session): start, end, views and distinct products."""
    return assigned.groupBy("device_id", "session_start").agg(
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("product_id").alias("n_products"),
    ).select(
        "device_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        "n_views", "n_products",
    )


# Sessions with more distinct products than this are split into sub-blocks, so
# one task enumerates at most SPLIT_PRODUCTS**2 / 2 pairs of a long session.
SPLIT_PRODUCTS = 2000

# Sessions with more distinct products than this, such as a crawler's, are long.
LONG_PRODUCTS = 500

_SESSION = ["device_id", "session_start"]
_PAIR = ["product_a", "product_b"]


def _count_pairs(sp: DataFrame) -> DataFrame:
    """Sessions per pair of products, with every pair of every session formed.

    The pairs of a session are produced by a self equi-join on the session; a
    session cut into ``_k`` hash blocks has block pair (i, j), i <= j, joined in its
    own task, so a long session is spread over k(k+1)/2 tasks."""
    left = sp.select(
        *_SESSION, F.col("product_id").alias("_a"), F.col("_blk").alias("_i"),
        F.explode(F.sequence(F.col("_blk"), F.col("_k") - 1)).alias("_j"),
    )
    right = sp.select(
        *_SESSION, F.col("product_id").alias("_b"), F.col("_blk").alias("_j"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_i"),
    )
    pairs = left.join(right, [*_SESSION, "_i", "_j"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("_a") < F.col("_b"))
    )
    ordered = pairs.select(F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"))
    return ordered.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n_sessions"))


def _products_of_sessions(assigned: DataFrame, min_sessions: int, split: int) -> DataFrame:
    """Distinct products of each session with its size, written once.

    Products seen in fewer than ``min_sessions`` sessions cannot belong to a pair of the
    result and are dropped first."""
    sp = materialize(
        assigned.where(F.col("product_id").isNotNull()).select("device_id", "session_start", "product_id").distinct()
    )
    frequent = sp.groupBy("product_id").agg(F.count(F.lit(1)).alias("_ns")).where(F.col("_ns") >= min_sessions)
    # Cheap to recompute from the written table, so not written again.
    sp = sp.join(frequent.select("product_id"), "product_id", "left_semi")
    sizes = sp.groupBy(*_SESSION).agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 2)
    blocks = sizes.withColumn("_k", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(split))).cast("int"))
    return materialize(
        sp.join(blocks, _SESSION).withColumn("_blk", F.pmod(F.xxhash64("product_id"), F.col("_k")).cast("int"))
    )


def _common(pairs: DataFrame, sp: DataFrame) -> DataFrame:
    """Number of sessions in ``sp`` that hold both products, for each pair with any.

    The sessions are those of the pair's rarer product, as a popular one is in nearly all."""
    seen = sp.groupBy("product_id").agg(F.count(F.lit(1)).alias("_ns"))
    a, b = (seen.select(F.col("product_id").alias(c), F.col("_ns").alias("_n_" + c[-1])) for c in _PAIR)
    rarer = F.col("_n_a") <= F.col("_n_b")
    sided = pairs.select(*_PAIR).join(a, "product_a").join(b, "product_b").select(
        *_PAIR, F.when(rarer, F.col("product_a")).otherwise(F.col("product_b")).alias("_rare"),
        F.when(rarer, F.col("product_b")).otherwise(F.col("product_a")).alias("_other"),
    )
    first, second = (sp.select(*_SESSION, F.col("product_id").alias(c)) for c in ("_rare", "_other"))
    met = sided.join(first, "_rare").join(second, [*_SESSION, "_other"])
    return met.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n_sessions"))


def _add_common(pairs: DataFrame, sp: DataFrame) -> DataFrame:
    """Pairs with the sessions of ``sp`` that hold both products added to their number."""
    more = _common(pairs, sp).withColumnRenamed("n_sessions", "_more")
    return pairs.join(more, _PAIR, "left").select(*_PAIR, (F.col("n_sessions") + F.coalesce("_more", F.lit(0))).alias("n_sessions"))


def _seen_again(sp: DataFrame, min_sessions: int) -> DataFrame:
    """Rows of the products that at least ``min_sessions`` sessions of ``sp`` hold."""
    again = sp.groupBy("product_id").agg(F.count(F.lit(1)).alias("_ns")).where(F.col("_ns") >= min_sessions)
    return sp.join(again, "product_id")


def co_viewed_pairs(
    assigned: DataFrame, min_sessions: int = 2, split: int = SPLIT_PRODUCTS, long: int = LONG_PRODUCTS
) -> DataFrame:
    """Unordered pairs of different products viewed in at least ``min_sessions``
    common sessions, with the number of such sessions.

    A session of more than ``long`` products holds far more pairs than are ever seen
    again, so its pairs are not all formed: a pair of the result either occurs in a
    shorter session, and is then looked up in the long ones, or both its products occur
    in ``min_sessions`` long sessions.
    """
    sp = _products_of_sessions(assigned, min_sessions, split)
    in_short = materialize(_count_pairs(sp.where(F.col("_size") <= long)))
    in_long = sp.where(F.col("_size") > long)
    only_long = _count_pairs(_seen_again(in_long, min_sessions)).join(in_short, _PAIR, "left_anti")
    return _add_common(in_short, in_long).unionByName(only_long).where(F.col("n_sessions") >= min_sessions)


def linking_pairs(
    assigned: DataFrame, min_sessions: int = 2, split: int = SPLIT_PRODUCTS, long: int = LONG_PRODUCTS
) -> DataFrame:
    """Enough of the :func:`co_viewed_pairs` to connect all products that these connect.

    The pairs that only long sessions hold can be as many as the square of their
    products, and nearly all connect what is connected already.  So each product of a
    long session is first paired with the session's most popular one only.  Then
    the products that are still apart from most of their session are paired with all others
    of it that they are not connected to.
    """
    sp = _products_of_sessions(assigned, min_sessions, split)
    in_short = materialize(_count_pairs(sp.where(F.col("_size") <= long)))
    enough = F.col("n_sessions") >= min_sessions
    in_long = materialize(_seen_again(sp.where(F.col("_size") > long), min_sessions))
    looked_up = _add_common(in_short.where(~enough), sp.where(F.col("_size") > long)).where(enough)

    popular = in_long.groupBy(*_SESSION).agg(F.max(F.struct("_ns", "product_id"))["product_id"].alias("_top"))
    to_top = in_long.join(popular, _SESSION).where("product_id <> _top").select(
        F.least("product_id", "_top").alias("product_a"), F.greatest("product_id", "_top").alias("product_b")
    ).distinct()
    found = materialize(in_short.where(enough).unionByName(looked_up).unionByName(_common(to_top, in_long).where(enough)).select(*_PAIR))

    groups = connected_components(found.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst")))
    grouped = in_long.join(groups.withColumnRenamed("node", "product_id"), "product_id", "left").select(
        *_SESSION, "product_id", F.coalesce("group_id", "product_id").alias("_group")
    )
    shares = grouped.groupBy(*_SESSION, "_group").agg(F.count(F.lit(1)).alias("_n"))
    main = shares.groupBy(*_SESSION).agg(F.max(F.struct("_n", "_group"))["_group"].alias("_main"))
    grouped = materialize(grouped.join(main, _SESSION))
    apart = grouped.where("_group <> _main").select(*_SESSION, F.col("product_id").alias("_a"), F.col("_group").alias("_group_a"))
    # Two products that are both apart from their session meet twice; one of the two counts.
    left = apart.join(grouped, _SESSION).where("_group_a <> _group AND (_group = _main OR _a < product_id)").select(
        F.least("_a", "product_id").alias("product_a"), F.greatest("_a", "product_id").alias("product_b")
    )
    return found.unionByName(left.groupBy(*_PAIR).agg(F.count(F.lit(1)).alias("n_sessions")).where(enough).select(*_PAIR))


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected component of every node of an undirected graph given as (src, dst)
    edges: ``group_id`` is the least node id of the component."""
    found = components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return found.select("node", F.col("component").alias("group_id"))
