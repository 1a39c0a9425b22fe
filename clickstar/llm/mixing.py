"""Mixing sources to target weights by systematic sampling.

Each document of a source expects ``target / source size`` copies.  The expected
copies are summed along the source, one random offset is added, and a document is
emitted once for every integer boundary its share of the sum crosses.  Documents
lie along the source by size, so the words taken stay close to the target.

A document that holds much of its source would still throw the sum off, whichever way
it is rounded.  Such long documents are placed first, and the others share what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from clickstar.session import stored
from clickstar.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 20260504
#: Steps of a doubling of size: together with hash parts they cut a source into parts of near-equal sizes.
STEPS = 16
#: Documents of the corpus for each hash part of a step, so that no part outgrows a task; there are 8 at least.
DOCUMENTS_PER_PART = 50_000_000
#: A document is long if it holds more than one in so many words of its source.
LONG = 50


def word_count(text: str = "text") -> Column:
    """Number of words of a text: runs of anything but blanks; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (source, source_size) with the words each one gives to the mix.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    all words; none gives more than ``most`` times its size, and what it cannot
    give is shared again by weight.
    """
    whole = W.partitionBy()
    turn = (F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    filling = W.orderBy("full_at", F.asc_nulls_last("source"))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1).cast("double"))
        .withColumn("limit", (F.col("source_size") * most).cast("double"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        # Sources fill up in this order as the common level (words per weight) rises.
        .withColumn("before", F.coalesce(F.sum("limit").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("level", (F.sum("source_size").over(whole) - F.col("before")) / F.col("sharing"))
        .withColumn("level", F.min_by(F.when(F.col("full_at") > F.col("level"), F.col("level")), F.when(F.col("full_at") > F.col("level"), F.col("full_at"))).over(whole))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))
    )


def _place_long(sizes: Column, target: Column, source_size: Column, most: int) -> Column:
    """Whole copies of a source's long documents, longest first: ``(target, size, copies)``, with
    the target and size left to all others.

    Each one gets the number of copies nearest to the rate still needed, among those
    after which the others can reach the target.
    """
    def place(state: Column, size: Column) -> Column:
        rest = state["size"] - size

        def choice(n: Column) -> Column:
            left = state["target"] - n * size
            return F.struct(F.greatest(F.lit(0.0), -left, left - rest * most).alias("miss"), F.abs(n - state["target"] / state["size"]).alias("off"), n.alias("n"))

        n = F.array_min(F.transform(F.sequence(F.lit(0), F.lit(most)), choice))["n"]
        return F.struct((state["target"] - n * size).alias("target"), rest.alias("size"), F.concat(state["copies"], F.array(n)).alias("copies"))

    return F.aggregate(sizes, F.struct(target.alias("target"), source_size.alias("size"), F.array().cast("array<int>").alias("copies")), place)


def copies(docs: DataFrame, size: Column, key: list[str | Column], source: str = "source", weights: tuple[int, ...] = WEIGHTS,
           most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Every document as ``(doc, size, source_size, target, copies)``.

    ``doc`` holds the row's own columns, whatever their names.  ``key`` orders
    documents of equal size, so that reruns agree; rows with equal keys are
    interchangeable.  A null source is a source of its own; a source without
    words gives nothing; an empty table gives an empty table.  A source misses its target
    by more than a long document's share only if whole copies of its documents cannot add up to it.
    """
    # A prefix keeps a null source apart from every string.
    rows = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("origin"),
        F.col(source).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), *key).alias("order"),
    )
    sizes = stored(rows.drop("doc"), "sizes")
    n_parts = max(8, -(-sizes.count() // DOCUMENTS_PER_PART))
    is_long = F.col("size") * LONG > F.col("source_size")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumn("origin", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    # Spark knows the size of a written table, so it copies a small one to all tasks and leaves the rows of a hot source where they are.
    targets = stored(targets, "targets")
    # Fewer than LONG documents of a source can be long.
    longest = sizes.join(targets, "origin").where(is_long).groupBy("origin").agg(F.sort_array(F.collect_list("size"), asc=False).alias("long"))
    placed = _place_long(F.coalesce("long", F.array().cast("array<long>")), F.col("target"), F.col("source_size"), most)
    plan = targets.join(longest, "origin", "left").withColumn("placed", placed)
    rate = F.when(F.col("placed.size") > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(most)), F.col("placed.target") / F.col("placed.size")))).otherwise(0.0)
    plan = stored(plan.select("origin", "source_size", "target", "placed.copies", rate.alias("rate")), "plan")

    part = F.when(~is_long, F.struct(
        F.coalesce(F.floor(F.log2(F.greatest(F.col("size"), F.lit(1))) * STEPS), F.lit(0)).cast("int").alias("step"),
        F.pmod(F.col("order"), F.lit(n_parts)).cast("int").alias("part"),
    )).otherwise(F.struct(F.lit(-1).alias("step"), F.lit(0).alias("part")))
    parts = sizes.join(plan, "origin").groupBy("origin", part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum(F.when(F.col("part.step") >= 0, F.col("n")).otherwise(0)).over(W.partitionBy("origin").orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    starts = parts.select("origin", "part", F.coalesce(before, F.lit(0)).alias("start"))
    in_part = F.row_number().over(W.partitionBy("origin", "part").orderBy(F.desc("size"), "order"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "origin"), F.lit(1 << 30)) / (1 << 30)
    nth = F.col("start") + F.col("in_part")
    sampled = F.floor(F.col("rate") * nth + offset) - F.floor(F.col("rate") * (nth - 1) + offset)
    return (
        rows.join(plan, "origin").withColumn("part", part).join(starts, ["origin", "part"]).withColumn("in_part", in_part)
        .select("doc", "size", "source_size", "target", F.when(F.col("part.step") < 0, F.get("copies", F.col("in_part") - 1)).otherwise(sampled).cast("long").alias("copies"))
    )


def mix(docs: DataFrame, key: list[str | Column], text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    taken = copies(docs, word_count(text), key, source, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document: ``doc_id, size, source_size, target, taken``
    (words; ``taken`` counts repeats)."""
    docs = stored(read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("words")), "words")
    out = copies(docs, F.col("words"), ["doc_id", "words"])
    return out.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
