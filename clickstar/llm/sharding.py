"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many arcs of a hash ring (virtual nodes).  A row belongs to the
shard whose virtual node follows its position; a shard that is full keeps its
quota and hands the rest clockwise to the next shards with room.  Quotas differ
by one row at most, so counts are balanced exactly, and only the rows above a
quota leave their own shard.

The ring is cut into a fixed number of cells.  Rows are counted per cell, the
overflow is planned on those counts alone, and each row then finds its shard by
its rank inside its cell.  No task sees more than one cell of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from clickstar.sources.tables import read_table

SHARDS = 24
VIRTUAL_NODES = 64
CELL_BITS = 14


def ring_owners(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES, cell_bits: int = CELL_BITS) -> DataFrame:
    """One row per ring cell with the shard of the next virtual node clockwise."""
    cells = 1 << cell_bits
    nodes = (
        spark.range(shards * virtual_nodes)
        .select((F.col("id") % shards).cast("int").alias("shard"),
                F.pmod(F.xxhash64(F.lit("node"), "id"), F.lit(cells)).alias("cell"))
        .groupBy("cell").agg(F.min("shard").alias("shard"))
    )
    ahead = W.orderBy(F.desc("cell"))
    return spark.range(cells).select(F.col("id").alias("cell")).join(nodes, "cell", "left").select(
        "cell", F.coalesce(F.last("shard", True).over(ahead), F.min_by("shard", F.when(F.col("shard").isNotNull(), F.col("cell"))).over(W.partitionBy())).alias("shard"))


def plan_cells(counts: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each cell go: ``(cell, lo, hi, shard, slot)``.

    Rows ranked ``lo`` to ``hi - 1`` in the cell go to ``shard``, numbered from
    ``slot`` on.  ``counts`` holds ``(cell, n)``; both tables have one row per
    ring cell at most, whatever the corpus holds.
    """
    everything, by_shard = W.partitionBy(), W.partitionBy("shard")
    along = by_shard.orderBy("cell")
    big = "decimal(19,0)"
    cells = (
        owners.join(counts, "cell", "left").fillna(0, ["n"])
        .withColumn("total", F.sum("n").over(everything))
        .withColumn("quota", F.expr(f"total div {shards} + if(shard < total % {shards}, 1, 0)"))
        .withColumn("demand", F.sum("n").over(by_shard))
        .withColumn("upto", F.sum("n").over(along))
        .withColumn("nth", F.row_number().over(along))
        .withColumn("n_cells", F.count("*").over(by_shard))
        # An overfull shard gives up rows evenly along its arcs ...
        .withColumn("keep", F.expr(
            f"""if(demand <= quota, n, cast(quota as {big}) * cast(upto as {big}) div demand
                                     - cast(quota as {big}) * cast(upto - n as {big}) div demand)"""))
        # ... and a shard with room offers it evenly along its own.
        .withColumn("room", F.expr(
            f"""if(demand >= quota, 0L, cast(quota - demand as {big}) * nth div n_cells
                                      - cast(quota - demand as {big}) * (nth - 1) div n_cells)"""))
        .withColumn("over", F.col("n") - F.col("keep"))
    )
    # Start the walk where no overflow passes, so each overflowing row meets room ahead of it.
    ring = W.orderBy("cell")
    cells = cells.withColumn("passing", F.sum(F.col("over") - F.col("room")).over(ring))
    cells = cells.withColumn("start", F.min_by("cell", F.struct("passing", "cell")).over(everything))
    cells = cells.withColumn("walk", F.when(F.col("cell") > F.col("start"), F.col("cell")).otherwise(F.col("cell") + (1 << 40)))
    walk = W.orderBy("walk")
    cells = cells.withColumn("over_end", F.sum("over").over(walk)).withColumn("room_end", F.sum("room").over(walk))

    leaving = cells.where("over > 0").select(
        F.col("over_end").alias("end"), "cell", (F.col("over_end") - F.col("over") - F.col("keep")).alias("base"), F.lit(None).cast("int").alias("shard"))
    taking = cells.where("room > 0").select(
        F.col("room_end").alias("end"), F.lit(None).cast("long").alias("cell"), F.lit(None).cast("long").alias("base"), "shard")
    ends = leaving.unionByName(taking).groupBy("end").agg(F.max("cell").alias("cell"), F.max("base").alias("base"), F.max("shard").alias("shard"))
    ahead = W.orderBy(F.desc("end"))
    moved = ends.select(
        F.last("cell", True).over(ahead).alias("cell"), F.last("base", True).over(ahead).alias("base"),
        F.last("shard", True).over(ahead).alias("shard"), "end", F.lag("end", 1, 0).over(W.orderBy("end")).alias("begin"),
    ).select("cell", (F.col("begin") - F.col("base")).alias("lo"), (F.col("end") - F.col("base")).alias("hi"), "shard")
    pieces = cells.where("keep > 0").select("cell", F.lit(0).cast("long").alias("lo"), F.col("keep").cast("long").alias("hi"), "shard").unionByName(
        moved.select("cell", F.col("lo").cast("long").alias("lo"), F.col("hi").cast("long").alias("hi"), "shard"))
    placed = W.partitionBy("shard").orderBy("cell", "lo")
    return pieces.withColumn("slot", F.sum(F.col("hi") - F.col("lo")).over(placed) - (F.col("hi") - F.col("lo")))


def assign_shards(rows: DataFrame, key: list[str | Column], shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES,
                  cell_bits: int = CELL_BITS) -> DataFrame:
    """Every row of ``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its
    gapless number in the shard.

    Shard counts differ by one at most.  The place on the ring depends on the
    values of ``key``; include the text so that repeated ids spread.  Null keys
    have a place like any other value, rows with equal keys share one and are
    interchangeable, an empty table gives an empty table, and columns already
    named ``shard`` or ``slot`` are replaced.
    """
    at = F.xxhash64(*key)
    seen = rows.select(F.struct("*").alias("row"), at.alias("at"), F.shiftrightunsigned(at, 64 - cell_bits).alias("cell"))
    counts = seen.groupBy("cell").agg(F.count("*").alias("n"))
    plan = plan_cells(counts, ring_owners(rows.sparkSession, shards, virtual_nodes, cell_bits), shards)
    ranked = seen.withColumn("rank", F.row_number().over(W.partitionBy("cell").orderBy("at")) - 1)
    # The plan has a few rows per ring cell at most, so it can be broadcast at any corpus size.
    placed = ranked.join(F.broadcast(plan), (ranked.cell == plan.cell) & (F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("hi")))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*kept, F.col("shard"), (F.col("slot") + F.col("rank") - F.col("lo")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents over 24 shards, with the size and checksum a reader needs to
    verify a shard: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.
    ``size`` is the text's UTF-8 bytes plus 8; ``law`` says that counts are equal."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
