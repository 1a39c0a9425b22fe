"""Removing byte strings that stand anywhere else in the corpus, with a sparse suffix array.

A text of ``n`` bytes has nearly ``n`` suffixes, too many to sort.  Neighbouring
suffixes repeat together, though, so they are taken in runs: all that have the same
anchor, the place ahead of them whose bytes have the least hash.  A run stands in the
array as one suffix with two leading tokens: the bytes that all its strings share (``core``)
and those that any of them covers (``whole``), both hashed.

The array is cut into buckets at sampled splitters; each bucket is sorted by one
token after the other, and only runs that tie in the first are compared in the
next.  A core found once means that no string of the run repeats; a whole found
twice means that all do.  Where cores agree and wholes differ, a match ends inside
the run.  One run of each such whole is opened: it is cut into shorter runs, in the
end single suffixes, which are sorted in the same way.  Equal suffixes may fill many
buckets, so each bucket is also compared with the next one at their boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.tokens import mixed, slices
from clickstar.session import stored
from clickstar.sources.tables import read_table

LENGTH = 400

#: Bytes hashed at once.  An anchor is told by three times as many, as long as strings are not very short.
GRAM = 8

#: A run that is opened is first cut into so many.
PIECES = 20

#: Suffixes that one task sorts (about 32 bytes each), once there are more than the session's partitions take.
BUCKET = 1 << 22

#: Texts are taken in slices of about this many bytes; each byte needs some 100 bytes of memory for a moment.
SLICE_BYTES = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

RUNS = "core long, whole long, doc long, first int, last int"


class Strings:
    """The bytes of several texts, and hashes of any of their substrings."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None and len(data) else np.zeros(0, np.uint8)
        self.ends = ends - ends[0]

    def hash_all(self) -> None:
        padded = np.concatenate((self.bytes, np.zeros(GRAM, np.uint8)))
        with np.errstate(over="ignore"):
            self.grams = mixed(np.ndarray(len(self.bytes), "<u8", padded, strides=(1,)) + np.uint64(BASE))
            self.shifts = np.cumprod(np.full(len(self.bytes), INVERSE, np.uint64))
            self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.grams * np.cumprod(np.full(len(self.bytes), BASE, np.uint64)))))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from ``start`` to ``end``, at least ``GRAM`` of them."""
        with np.errstate(over="ignore"):
            aligned = (self.sums[end - GRAM + 1] - self.sums[start]) * self.shifts[start]
            return mixed(aligned + (end - start).astype(np.uint64)).view(np.int64)

    def starts(self, length: int) -> np.ndarray:
        """Every place from which ``length`` bytes of the same text follow."""
        inside = np.zeros(len(self.bytes) + 1, np.int8)
        long = np.diff(self.ends) >= length
        inside[self.ends[:-1][long]] = 1
        inside[self.ends[1:][long] - length + 1] -= 1
        return np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))


def _core(length: int) -> int:
    """Least number of bytes from the anchor of a string to its end."""
    return max(GRAM, length // 6)


def _anchors(texts: Strings, length: int) -> np.ndarray:
    """The anchor of each string: the place of the least hash ahead, the first of several."""
    marks = texts.grams.copy()
    if _core(length) >= 3 * GRAM:
        with np.errstate(over="ignore"):
            for k in (1, 2):
                marks[:-k * GRAM] += texts.grams[k * GRAM:] * np.uint64(2 * k + 1)
            marks = mixed(marks)
    marks = marks >> np.uint64(32) << np.uint64(32) | np.arange(len(marks), dtype=np.uint64)
    width, seen = length - _core(length) + 1, 1
    while seen < width:
        step = min(seen, width - seen)
        marks = np.minimum(marks[:-step], marks[step:])
        seen += step
    return (marks & np.uint64(0xFFFFFFFF)).astype(np.int64)


def runs(texts: Strings, starts: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """``(core, whole, first, last)`` of every run among the string ``starts``: those with the
    same anchor, in pieces of ``width`` counted back from it.

    The anchor depends only on the string itself, so equal strings have it at the
    same place and stand at the same place of their runs.
    """
    if not len(starts):
        return starts, starts, starts, starts
    anchor = _anchors(texts, length)[starts]
    anchor -= (anchor - starts) // width * width
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1))
    first, last = starts[np.concatenate(([0], cut + 1))], starts[np.append(cut, len(starts) - 1)]
    shared = anchor[np.append(cut, len(starts) - 1)]
    return texts.hashes(shared, shared - width + 1 + length), texts.hashes(first, last + length), first, last


def _rows(texts: Strings, docs: pa.Array, core: np.ndarray, whole: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    of = np.searchsorted(texts.ends, first, side="right") - 1
    begin = texts.ends[of]
    return pa.RecordBatch.from_arrays(
        [pa.array(core), pa.array(whole), docs.take(pa.array(of)), pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32))],
        ["core", "whole", "doc", "first", "last"])


def multikey_order(*tokens: np.ndarray) -> np.ndarray:
    """The order of suffixes by their leading tokens: each token sorts only those that tie in all before it."""
    order = np.argsort(tokens[0])
    tied = np.diff(tokens[0][order]) == 0
    for token in tokens[1:]:
        group = np.concatenate(([0], np.cumsum(~tied)))
        at = np.flatnonzero(np.append(tied, False) | np.insert(tied, 0, False))
        order[at] = order[at][np.lexsort((token[order[at]], group[at]))]
        tied &= np.diff(token[order]) == 0
    return order


def _sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one bucket that repeat or have to be opened, and those at its edges (``place`` is theirs in the bucket)."""
    table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    core, whole = (table.column(name).to_numpy() for name in ("core", "whole"))
    order = multikey_order(core, whole)
    core, whole = core[order], whole[order]
    same_core = np.concatenate(([False], core[1:] == core[:-1], [False]))
    same = np.concatenate(([False], whole[1:] == whole[:-1], [False])) & same_core
    repeated = same[1:] | same[:-1]
    group = np.cumsum(~same_core[:-1]) - 1
    wholes = np.bincount(group, weights=~same[:-1])
    opened = ~same[:-1] & (wholes[group] > 1)
    edge = np.zeros(len(order), bool)
    edge[[0, np.searchsorted(group, group[-1]), -1]] = True
    kept = np.flatnonzero(repeated | opened | edge)
    rows = table.select(["doc", "first", "last"]).take(pa.array(order[kept]))
    # Only edges are compared again.
    tokens = [pa.array(token[kept], mask=~edge[kept]) for token in (core, whole)]
    columns = [*tokens, *rows.columns, pa.array(repeated[kept]), pa.array(opened[kept]),
               pa.array(np.full(len(kept), TaskContext.get().partitionId(), np.int32), mask=~edge[kept]), pa.array(kept)]
    yield from pa.table(columns, ["core", "whole", *rows.column_names, "repeated", "opened", "bucket", "place"]).to_batches()


def _across(edges: list[Row]) -> list[dict]:
    """Compare each bucket with the next one that has rows, and correct the flags of the rows at their edges."""
    buckets: dict[int, list[dict]] = {}
    for row in sorted(edges, key=lambda r: (r.bucket, r.place)):
        buckets.setdefault(row.bucket, []).append(row.asDict())
    for before, after in pairwise(buckets.values()):
        left, right = before[-1], after[0]
        if left["core"] == right["core"]:
            if left["whole"] == right["whole"]:
                left["repeated"] = right["repeated"] = True
            else:
                # The first run of the bucket's last core stands for its whole.
                next(row for row in before if row["core"] == left["core"])["opened"] = right["opened"] = True
    return [row for rows in buckets.values() for row in rows]


def sort_suffixes(rows: DataFrame) -> DataFrame:
    """``(doc, first, last, repeated, opened)`` of the runs (``core, whole, doc, first, last``)
    that repeat or must be opened.  The driver sees three rows of each bucket."""
    spark = rows.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // BUCKET)
    # Documents and places count too, so that many equal suffixes are spread over several buckets.
    ranged = rows.repartitionByRange(buckets, "core", "whole", "doc", "first")
    found = stored(ranged.mapInArrow(_sort_bucket, f"{RUNS}, repeated boolean, opened boolean, bucket int, place long"), "suffixes")
    edges = spark.createDataFrame(_across(found.where("bucket is not null").collect()), found.schema)
    return found.where("bucket is null").unionByName(edges).select("doc", "first", "last", "repeated", "opened")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` of every document: ``kept`` are the
    bytes outside any string of ``length`` bytes that also starts elsewhere, in this or another text.

    Null and empty texts have no bytes, and texts below ``length`` stay whole.  Rows
    that are repeated are copies of each other, so both lose their text.  Null ids are
    allowed.  A text of any length is taken whole, in one task.  Removing bytes may cut
    a character in two, hence ``kept`` is binary.
    """
    if length < 2 * GRAM:
        raise ValueError(f"strings of less than {2 * GRAM} bytes are not supported")
    # Rows are told apart by a hash: ids may be missing or repeated.
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(doc_id, text).alias("doc"))

    def cut_into_runs(width: int):
        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, most=SLICE_BYTES):
                    texts = Strings(part.column("text"))
                    texts.hash_all()
                    starts = _every(*_places(part.column("opened"), texts)) if "opened" in part.schema.names else texts.starts(length)
                    yield _rows(texts, part.column("doc"), *runs(texts, starts, length, width))

        return cut

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=SLICE_BYTES):
                texts = Strings(part.column("text"))
                first, last = _places(part.column("repeated"), texts)
                depth = np.bincount(first, minlength=len(texts.bytes) + 1) - np.bincount(last + length, minlength=len(texts.bytes) + 1)
                removed = np.cumsum(depth)[:-1] > 0
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                at_start = texts.ends[:-1][np.diff(texts.ends) > 0]
                begins[at_start] = removed[at_start]
                n_removed, n_spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[texts.ends]) for x in (removed, begins))
                n_bytes = np.diff(texts.ends)
                offsets = np.concatenate(([0], np.cumsum(n_bytes - n_removed))).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(texts.bytes[~removed].tobytes())])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_bytes), pa.array(n_removed), pa.array(n_spans), kept],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    to_cut = long_texts = docs.where(F.octet_length("text") >= length).select("text", "doc")
    repeated = []
    longest = length - _core(length) + 1
    for width in (longest, max(1, longest // PIECES), 1):
        found = sort_suffixes(stored(to_cut.mapInArrow(cut_into_runs(width), RUNS), "runs"))
        repeated.append(found.where("repeated").select("doc", "first", "last"))
        to_cut = long_texts.join(_by_document(found.where("opened"), "opened"), "doc").select("text", "doc", "opened")
    repeated = repeated[0].unionByName(repeated[1]).unionByName(repeated[2])
    marked = docs.join(_by_document(repeated, "repeated"), "doc", "left").select("doc_id", "text", "repeated")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def _by_document(runs: DataFrame, name: str) -> DataFrame:
    """The runs of each document as one list of ``first << 32 | last``; it is no longer than its text."""
    return runs.groupBy("doc").agg(F.collect_set(F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("last").cast("long"))).alias(name))


def _places(lists: pa.Array, texts: Strings) -> tuple[np.ndarray, np.ndarray]:
    """First and last starts of the runs in ``lists``, counted from the first text."""
    counts = np.asarray(pc.fill_null(pc.list_value_length(lists), 0))
    packed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    begin = np.repeat(texts.ends[:-1], counts)
    return begin + (packed >> 32), begin + (packed & 0xFFFFFFFF)


def _every(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    counts = last - first + 1
    return np.repeat(first - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum()) if len(first) else first


def strip_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without byte strings found elsewhere in the corpus:
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` (of the bytes kept)."""
    cleaned = without_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
