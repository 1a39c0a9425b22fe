"""Documents whose sets of word shingles are nearly equal (Jaccard similarity).

Shingles are put in one order for all documents, long ones first, because long
words are rare.  Two similar sets must agree early in that order, so only a prefix
of each set is indexed.  Shingles found in many prefixes (shared passages, large
groups of copies) go to the end of the order and are indexed in pairs, not alone;
the prefix is extended until any two similar sets still share an entry.  Sets that
share an entry are then compared in full.

Groups of near copies would give a number of pairs that grows with the square of
their size.  Only whether documents are connected matters here, so sets are first
compared with one other set of their entries, which joins most of a group, then with
a few random ones, which joins most outliers.  All remaining pairs are compared only
between sets that are not connected yet, each once, however many entries it shares.
Entries held by the very same sets (the shingles of one shared passage) count as one
there, and pairs whose parity bits differ in too many places are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.tokens import Words, gram_hashes, mixed, slices
from clickstar.operators.components import components
from clickstar.session import discard, stored
from clickstar.sources.tables import read_table

SHINGLE = 3
#: Least similarity of a link, in percent.
PERCENT = 90

#: A shingle in more prefixes than this is frequent; the most frequent ones (8 MB of them at most) are indexed in pairs.
FREQUENT, MOST_FREQUENT = 32, 1_000_000

#: Shingles of a set are also counted in so many cells: two sets have no more in common than their cells allow.
CELLS = 256

#: Random partners of each set in the largest group left, on average, before all pairs that are still open are formed.
PARTNERS = 64


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> Iterator[np.ndarray]:
    """The set of shingles of each text, sorted in the common order.

    The top byte of a shingle is small where its words are long, the rest is a
    hash.  A text of fewer words is one shingle; a text without words has none.
    """
    words = Words(texts, lower=True)
    hashes = words.hashes()
    grams = gram_hashes(hashes, shingle) >> np.uint64(8)
    upto = np.concatenate(([0], np.cumsum(np.asarray(pa.compute.binary_length(words.flat)).astype(np.int64))))
    lengths = upto[shingle:] - upto[:-shingle]
    grams |= (255 - np.minimum(lengths, 255)).astype(np.uint64) << np.uint64(56)
    for begin, end in zip(words.starts, words.starts[1:]):
        n = end - begin
        yield np.unique(grams[begin:end - shingle + 1]) if n >= shingle else gram_hashes(hashes[begin:end], n) if n else grams[:0]


def set_id(shingles: np.ndarray) -> np.int64:
    """A 64-bit hash of a set of shingles; equal sets count as one from here on."""
    with np.errstate(over="ignore"):
        return mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0]


def _slack(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar set may lack."""
    return n - -(-percent * n // 100)


def _prefix(n: int, percent: int) -> int:
    """How many shingles of a set of ``n`` a similar but unequal set cannot all lack; 0 if there is no such set."""
    slack = _slack(n, percent)
    return slack + 1 if slack or 100 * n >= percent * (n + 1) else 0


def _level(n: int) -> int:
    """Classes of frequent shingles for sets of ``n``, a power of two near ``n / 10``."""
    return 1 << max(0, int(n // 10).bit_length() - 1)


def index_entries(shingles: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Entries of a set in the index: two sets that are similar but not equal share one.

    Frequent shingles fall into classes and are indexed in pairs of one class.  A
    class with a single shingle gives no pair, so it adds nothing to what a similar
    set cannot lack, and the prefix grows by one.  The number of classes depends on
    the set's size; a set takes every number that a similar set may have.
    """
    n = len(shingles)
    prefix = _prefix(n, percent)
    if not prefix:
        return shingles[:0]
    at = np.minimum(np.searchsorted(frequent, shingles), max(0, len(frequent) - 1))
    common = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    rare, common = shingles[~common], shingles[common]
    if len(rare) >= prefix:
        return mixed(rare[:prefix])
    entries = [mixed(rare)]
    for classes in {_level(-(-percent * n // 100)), _level(n), _level(100 * n // percent)}:
        of = mixed(common) % np.uint64(classes)
        first = np.zeros(len(common), bool)
        first[np.unique(of, return_index=True)[1]] = True
        taken = np.searchsorted(np.cumsum(~first), prefix - len(rare)) + 1
        order = np.argsort(of[:taken], kind="stable")
        tokens, of = common[:taken][order], of[:taken][order]
        for step in range(1, taken):
            same = of[step:] == of[:-step]
            if not same.any():
                break
            with np.errstate(over="ignore"):
                entries.append(mixed(tokens[:-step][same] * np.uint64(0x9E3779B97F4A7C15) + tokens[step:][same] + np.uint64(classes)))
    return np.unique(np.concatenate(entries))


def _parities(cells: pa.Array) -> pa.Array:
    """Whether each cell's count is odd, as bits of a few numbers.

    Every shingle that only one of two sets has changes one bit, so the sets differ
    in at least as many shingles as bits.
    """
    odd = (cells.flatten().to_numpy() & 1).astype(np.uint8).reshape(-1, CELLS)
    words = np.packbits(odd, axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in words.T], [f"w{k}" for k in range(CELLS // 64)])


PARITIES = "struct<" + ", ".join(f"w{k}: long" for k in range(CELLS // 64)) + ">"


def _map_sets(docs: DataFrame, shingle: int, schema: str, rows_of) -> DataFrame:
    """Apply ``rows_of(batch, sets)`` to slices of ``docs`` with their shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield rows_of(part, list(shingle_sets(part.column("text"), shingle)))

    return docs.mapInArrow(run, schema)


def _lists(parts: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(flat.view(np.int64)))


def _shorts(parts: list[np.ndarray]) -> pa.Array:
    """How many shingles of each set fall into each cell."""
    counts = [np.bincount((mixed(x) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS) for x in parts]
    # A full cell keeps its parity.
    counts = [np.where(x > 32767, 32766 + (x & 1), x) for x in counts]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * CELLS, pa.int32()), pa.array(np.concatenate(counts).astype(np.int16)))


def _similar(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar: first by their cells, then in full."""
    def side(rows: DataFrame, key: str, column: str, name: str) -> DataFrame:
        return rows.select(F.col("set_id").alias(key), F.col(column).alias(name))

    def enough(common: Column, n: Column, m: Column) -> Column:
        return 100 * common >= percent * (n + m - common)

    total = lambda cells: F.aggregate(cells, F.lit(0), lambda s, c: s + c)
    most = total(F.zip_with("x", "y", lambda c, d: F.least(c, d)))
    # A cell that is full may hide more, so such sets go on unseen.
    full_cell = (F.array_max("x") >= 32766) | (F.array_max("y") >= 32766)
    pairs = pairs.join(side(sets, "a", "cells", "x"), "a").join(side(sets, "b", "cells", "y"), "b")
    candidates = stored(pairs.where(full_cell | enough(most, total(F.col("x")), total(F.col("y")))).select("a", "b"), "candidates")
    both = F.size(F.array_intersect("x", "y"))
    pairs = candidates.join(side(full, "a", "shingles", "x"), "a").join(side(full, "b", "shingles", "y"), "b")
    links = stored(pairs.where(enough(both, F.size("x"), F.size("y"))).select("a", "b").distinct(), "links")
    discard(candidates)
    return links


def _connected(before: DataFrame, found: DataFrame) -> DataFrame:
    """Links that connect the same sets as both tables do, from each set to the smallest of its component.

    They take the place of both, which are discarded."""
    connected = stored(components(before.unionByName(found)).select(F.col("node").alias("a"), F.col("component").alias("b")), "components")
    discard(before, found)
    return connected


def _labelled(entries: DataFrame, connected: DataFrame) -> DataFrame:
    """Entries with the component of their set, without those whose sets are all connected."""
    labelled = entries.join(connected.select(F.col("a").alias("set_id"), F.col("b").alias("component")), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    open_entries = labelled.groupBy("entry").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    return labelled.join(open_entries.select("entry"), "entry", "left_semi")


def _near(n: Column, m: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar."""
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _open_links(entries: DataFrame, connected: DataFrame, one_each: DataFrame, full: DataFrame, percent: int, share: float = 1.0) -> DataFrame:
    """Pairs (a, b) of similar sets that share an entry and are not connected yet.

    With a ``share`` below 1, only so many of all sets, picked at random, serve as partners of the others.
    """
    still_open = stored(_labelled(entries, connected), "open-entries")
    # Pairs share dozens of entries, so each set brings a list of its own, and a pair is formed at the first it shares.
    own = still_open.groupBy("set_id").agg(F.collect_list("entry").alias("own"))
    picked = F.pmod(F.xxhash64("set_id", F.lit("partner")), F.lit(1 << 30)) < int(share * (1 << 30))
    rest = stored(still_open.join(own, "set_id").join(one_each.select("set_id", "odd"), "set_id").withColumn("picked", picked), "open-entries")
    discard(still_open)
    other = rest.where("picked").select("entry", *(F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "component", "odd", "own")))
    apart = sum(F.bit_count(F.col(f"odd.w{k}").bitwiseXOR(F.col(f"odd_b.w{k}"))) for k in range(CELLS // 64))
    few_apart = apart * (100 + percent) <= (F.col("n") + F.col("n_b")) * (100 - percent)
    once = ~F.col("picked") | (F.col("set_id") < F.col("set_id_b"))
    pairs = rest.join(other, "entry").where(
        once & (F.col("component") != F.col("component_b")) & _near(F.col("n"), F.col("n_b"), percent) & few_apart
        & (F.array_min(F.array_intersect("own", "own_b")) == F.col("entry")))
    links = _similar(pairs.select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")), one_each, full, percent)
    discard(rest)
    return links


def link_sets(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) between set ids that connect all similar sets of ``docs`` (doc_id, text).

    ``sets`` describes the set of each document; see ``similar_documents``.  It is discarded
    once the sets to compare are taken from it.
    """
    spark = docs.sparkSession
    prefixes = sets.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") > FREQUENT)
    top = prefixes.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    frequent = spark.sparkContext.broadcast(np.sort(top.column(0).to_numpy().view(np.uint64)))

    def entries_of(part: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        entries = [index_entries(x, frequent.value, percent) for x in found]
        counts = [len(x) for x in entries]
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.repeat(np.array([set_id(x) for x in found]), counts)),
            pa.array(np.repeat(np.array([len(x) for x in found], np.int32), counts))], ["entry", "set_id", "n"])

    every = stored(_map_sets(docs.select("text"), shingle, "entry long, set_id long, n int", entries_of), "entries")
    frequent.destroy()
    shared = every.groupBy("entry").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least <> most")
    shared = stored(every.join(shared.select("entry"), "entry", "left_semi").distinct(), "shared-entries")
    discard(every)
    holders = shared.groupBy("entry").agg(F.count("*").alias("sets"), *(F.bit_xor(F.xxhash64("set_id", F.lit(k))).alias(f"x{k}") for k in (0, 1)))
    merged = holders.groupBy("sets", "x0", "x1").agg(F.min("entry").alias("entry"), F.count("*").alias("weight"))
    entries = stored(shared.join(merged.select("entry", "weight"), "entry"), "merged-entries")
    discard(shared)

    # Each set with a shared entry is taken from one document.
    one_each = sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("cells").alias("cells"), F.first("odd").alias("odd"))
    one_each = stored(one_each.join(entries.select("set_id").distinct(), "set_id", "left_semi"), "compared")
    discard(sets)
    # Documents without an id cannot be told apart and all stay; a set taken twice only costs space.
    chosen = docs.join(one_each.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    chosen = chosen.unionByName(docs.where("doc_id is null").select("text"))

    def full_sets(part: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.array([set_id(x) for x in found], np.int64)), _lists(found)], ["set_id", "shingles"])

    full = stored(_map_sets(chosen, shingle, "set_id long, shingles array<long>", full_sets), "sets")

    connected = spark.createDataFrame([], "a long, b long")
    turn = 0
    while True:
        # Each set is compared with one other: the pivot that most of its entries name.
        still_open = stored(_labelled(entries, connected), "open-entries")
        order = F.xxhash64("set_id", F.lit(turn))
        pivots = still_open.groupBy("entry").agg(F.min_by(F.struct("set_id", "n", "component"), order).alias("pivot"))
        votes = (
            still_open.join(pivots, "entry").where((F.col("component") != F.col("pivot.component")) & _near(F.col("n"), F.col("pivot.n"), percent))
            .groupBy("set_id", F.col("pivot.set_id").alias("pivot")).agg(F.sum("weight").alias("count"))
        )
        pairs = votes.groupBy("set_id").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("b")).select(F.col("set_id").alias("a"), "b")
        pairs = stored(pairs, "pairs")
        discard(still_open)
        found = _similar(pairs, one_each, full, percent)
        few = found.count() * 10 <= pairs.count()
        discard(pairs)
        connected = _connected(connected, found)
        turn += 1
        # Go on while this joins a good part of what is left.
        if few:
            break

    holders = _labelled(entries, connected).groupBy("entry").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    # Outliers of a large group are similar to many of its sets, so a few random partners connect most of them.
    # When only sets without such partners are left, each is compared with all others that share an entry.
    share = PARTNERS / max(holders, 1)
    while share < 1:
        connected = _connected(connected, _open_links(entries, connected, one_each, full, percent, share))
        share *= PARTNERS
    connected = _connected(connected, _open_links(entries, connected, one_each, full, percent))
    discard(entries, one_each, full)
    return connected


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` of every document: the size of its set and
    the smallest id reachable over links, its own included.

    Documents without words link with nothing, not even each other.  Rows with
    equal ids keep a row each; a null id stands for nothing but itself and is never
    the smallest unless the whole component has none.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def describe(part: pa.RecordBatch, found: list[np.ndarray]) -> pa.RecordBatch:
        cells = _shorts(found)
        return pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array(np.array([len(x) for x in found], np.int64)), pa.array(np.array([set_id(x) for x in found], np.int64)),
            _lists([x[:_prefix(len(x), percent)] for x in found]),
            cells, _parities(cells)], ["doc_id", "n_shingles", "set_id", "prefix", "cells", "odd"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = stored(_map_sets(docs, shingle, f"doc_id {id_type}, n_shingles long, set_id long, prefix array<long>, cells array<short>, odd {PARITIES}", describe), "prefixes")
    sets = stored(described.select("doc_id", "n_shingles", "set_id"), "set-ids")
    links = link_sets(docs, described, shingle, percent)
    labelled = sets.join(links.select(F.col("a").alias("set_id"), F.col("b").alias("component")), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    with_words = labelled.where("n_shingles > 0")
    least = with_words.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group of near copies, unchanged.

    Documents without words all stay, as do rows that share the id that stays.
    """
    groups = similar_documents(docs, doc_id, text, shingle, percent)
    staying = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("staying_id")).distinct()
    # The rows travel as one column, so that none of theirs can clash with the id.
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.struct(*docs.columns).alias("row"))
    return rows.join(staying, rows["doc_id"].eqNullSafe(staying["staying_id"]), "left_semi").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to: shingles of three
    words, similarity of 0.9 or more."""
    return similar_documents(read_table(spark, folder, "documents"))
