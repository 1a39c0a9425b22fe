"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over a few neighbouring words that ignores some of them,
so a changed word spoils only the seeds that look at it.  Seeds of the benchmark
and of the documents are hashed and joined; around each hit, document and item
are compared word by word, and an overlap counts when enough words agree.  The
masks are chosen so that every overlap that counts holds a seed without a changed
word.  Items too short for that are looked up whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.words import lower_words
from clickstar.session import materialize
from clickstar.sources.tables import read_table

#: Word positions that each seed looks at.
SEEDS = ((0, 1, 2, 4), (0, 6, 7, 8))
#: Items of fewer words must stand in a document unchanged.
SHORTEST = 9

#: An overlap is a stretch of this many words of an item of which at least so many agree.
STRETCH, AGREE = 13, 10

#: Seeds of documents are first looked up in a bitmap of the benchmark's: about so many bits a seed, 256 KB at most.
BITS_PER_SEED, MOST_BITS = 64, 1 << 21


def seed_hashes(words: str, masks: Sequence[Sequence[int]]) -> Column:
    """Hashes of every seed at every place of ``words``: all places of the first
    mask, then all of the next, ``size(words)`` each; null where a mask does not fit."""
    def at_places(hashes: Column) -> Column:
        return F.concat(*[
            F.transform(hashes, lambda _, i: F.when(i + mask[-1] < F.size(hashes), F.xxhash64(F.lit(str(tuple(mask))), *[F.get(hashes, i + at) for at in mask])))
            for mask in masks
        ])

    # Binding the word hashes as a lambda's argument computes them once per text.
    one = F.array(F.transform(words, lambda w: F.xxhash64(w)))
    return F.get(F.transform(one, at_places), F.lit(0))


def seed_bitmap(seeds: DataFrame, bits: int) -> Column:
    """``1 << bits`` bits as a constant array of longs; a seed's bit is given by its top ``bits`` bits."""
    marked = seeds.select(
        F.shiftrightunsigned("seed", 70 - bits).alias("id"),
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - bits}) & 63 as int))").alias("long"),
    ).groupBy("id").agg(F.bit_or("long").alias("long"))
    longs = seeds.sparkSession.range(1 << (bits - 6)).join(marked, "id", "left").select("id", F.coalesce("long", F.lit(0)).alias("long"))
    text = longs.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "long"))), lambda x: x["long"].cast("string")), ",")).first()[0]
    return F.split(F.lit(text), ",").cast("array<bigint>")


def _seeded(rows: DataFrame, masks: Sequence[Sequence[int]], *columns: str, bitmap: Column | None = None, bits: int = 0) -> DataFrame:
    """``columns`` with ``seed`` (hash) and ``place`` of every seed of ``words``, or of those that ``bitmap`` holds."""
    def entry(seed: Column, nth: Column) -> Column:
        found = F.struct(nth.alias("nth"), seed.alias("seed"))
        if bitmap is None:
            return F.when(seed.isNotNull(), found)
        at = F.shiftrightunsigned(seed, 64 - bits)
        long = F.get(bitmap, F.shiftrightunsigned(at, 6).cast("int"))
        return F.when(F.getbit(long, at.bitwiseAND(63).cast("int")) == 1, found)

    entries = F.filter(F.transform(seed_hashes("words", masks), entry), lambda e: e.isNotNull())
    keyed = rows.select(*columns, F.size("words").alias("places"), F.explode(entries).alias("entry"))
    return keyed.select(*columns, "entry.seed", (F.col("entry.nth") % F.col("places")).alias("place"))


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", stretch: int = STRETCH, agree: int = AGREE) -> DataFrame:
    """Benchmark items found in documents: ``(doc_id, text_hash, item_id, place, n_same, n_item)``.

    One row per document and item, at the place with most agreeing words;
    ``text_hash`` tells apart documents that share an id or have none.  Of equal
    items the smallest id stands for all.  An item shorter than ``stretch`` needs
    the same share of its words, and one under ``SHORTEST`` all of them in a row,
    so an item of a word or two is found wherever these stand.  Items without words
    and null texts are never reported.
    """
    items = (
        benchmark.select(F.col("item_id"), lower_words("text").alias("item")).where(F.size("item") > 0)
        .groupBy("item").agg(F.min("item_id").alias("item_id"))
    )
    items = materialize(items)
    rows = items.withColumnRenamed("item", "words")
    item_seeds, masks = _seeded(rows.where(F.size("words") >= SHORTEST), SEEDS, "item_id"), list(SEEDS)
    for (n,) in items.where(F.size("item") < SHORTEST).select(F.size("item")).distinct().collect():
        item_seeds = item_seeds.unionByName(_seeded(rows.where(F.size("words") == n), [range(n)], "item_id"))
        masks.append(range(n))
    item_seeds = materialize(item_seeds.withColumnRenamed("place", "item_place"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    bits = min(MOST_BITS, max(1 << 10, BITS_PER_SEED * item_seeds.count())).bit_length() - 1
    bitmap = seed_bitmap(item_seeds, bits)
    doc_seeds = _seeded(texts.select("doc_id", "text_hash", lower_words("text").alias("words")), masks, "doc_id", "text_hash", bitmap=bitmap, bits=bits)
    hits = doc_seeds.join(item_seeds, "seed").select(
        "doc_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct()
    hits = materialize(hits)

    same_doc = F.col("h.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("h.text_hash") == F.col("t.text_hash"))
    pairs = (
        texts.alias("t").join(hits.alias("h"), same_doc).select("h.*", lower_words("t.text").alias("words")).join(items, "item_id")
        .withColumn("same", F.transform("item", lambda w, i: (w == F.when(F.col("start") + i >= 0, F.get("words", F.col("start") + i))).eqNullSafe(True).cast("int")))
    )
    length = F.least(F.size("item"), F.lit(stretch))
    sums = F.transform(F.sequence(F.lit(1), F.size("item") - length + 1),
                       lambda i: F.aggregate(F.slice("same", i, length), F.lit(0), lambda a, b: a + b))
    overlaps = pairs.where(F.array_max(sums) * stretch >= length * agree)
    n_same = F.aggregate("same", F.lit(0), lambda a, b: a + b)
    best = F.max_by(F.struct(F.col("start").alias("place"), n_same.alias("n_same"), F.size("item").alias("n_item")), F.struct(n_same, -F.col("start")))
    return overlaps.groupBy("doc_id", "text_hash", "item_id").agg(best.alias("best")).select("doc_id", "text_hash", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, unchanged."""
    found = leaks(docs, benchmark, doc_id, text).select("doc_id", "text_hash").distinct()
    # The rows travel as one column, so that none of theirs can clash with the keys.
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("hash"), F.struct(*docs.columns).alias("row"))
    return rows.join(found, rows["id"].eqNullSafe(found["doc_id"]) & (rows["hash"] == found["text_hash"]), "left_anti").select("row.*")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark passages: one row per document and item."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")
