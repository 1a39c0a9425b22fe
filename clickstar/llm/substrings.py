"""Removing passages that other documents hold already, whatever surrounds them.

A window is 20 consecutive words.  Every word in a window that also starts
earlier (in a document with a smaller id, or before in the same one) is removed.

Few windows repeat, so counting them all exactly would be waste.  A first pass
counts windows in count-min sketches, one per partition, which are merged.  A
sketch never counts too few, so a second pass need only group the windows that it
holds to be repeated, and loses none.  To keep the sketches small, windows are
counted by their anchor: the 10 words of the window with the smallest hash.  Equal
windows have equal anchors, and neighbouring windows mostly share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.tokens import Words, gram_hashes, mixed, slices
from clickstar.sources.tables import read_table

WINDOW, ANCHOR = 20, 10

#: Sketch rows, and the range of cells of a row: one for about 7 bytes of text, which is 5 for an anchor.  At the upper
#: end (some 7 GB of text) a merged sketch takes 256 MB; beyond it more windows than needed are grouped, never fewer.
ROWS, FEWEST_BITS, MOST_BITS = 2, 16, 30

#: Ids that are null come after all others.
LAST_ID = (1 << 63) - 1


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


class Windows:
    """Windows of the words of several texts: ``start`` (word), ``text``, ``hash``, ``anchor``."""

    def __init__(self, words: Words, window: int = WINDOW, anchor: int = ANCHOR):
        self.hashes, self.window = words.hashes(), window
        n = max(0, len(self.hashes) - window + 1)
        self.inside = words.text[:n] == words.text[window - 1:window - 1 + n]
        self.start = np.flatnonzero(self.inside)
        self.text = words.text[self.start]
        self.hash = gram_hashes(self.hashes, window)[self.start] if n else np.zeros(0, np.uint64)
        self.grams = gram_hashes(self.hashes, anchor)
        self.anchors = _slide(self.grams, window - anchor + 1, np.minimum) if n else np.zeros(0, np.uint64)
        self.anchor = self.anchors[self.start]

    def check(self) -> np.ndarray:
        """32 more bits of hash, so that different windows are told apart in any corpus."""
        return (gram_hashes(self.hashes, self.window, 0xD6E8FEB86659FD93)[self.start] >> np.uint64(33)).astype(np.int32) if len(self.start) else np.zeros(0, np.int32)

    def anchor_places(self) -> np.ndarray:
        """Hash of every place in the texts that is the anchor of some window."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        width = len(self.grams) - len(self.anchors) + 1
        seen = np.zeros(len(self.grams) + width - 1, np.uint64)
        seen[width - 1:width - 1 + len(self.anchors)] = np.where(self.inside, self.anchors, np.uint64(0))
        return self.grams[_slide(seen, width, np.maximum) == self.grams]


def _cells(anchors: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The cell of each anchor in every row of the sketch."""
    for row in range(ROWS):
        with np.errstate(over="ignore"):
            yield mixed(anchors + np.uint64(row)) >> np.uint64(64 - bits)


def repeated_anchors(docs: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch: for each row and cell one bit, set where two or more anchors fell.

    Partitions send the cells they touched, cut into blocks of 65,536 cells; each
    block is summed in its own group, whose size does not grow with the corpus as
    long as ``bits`` does.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Windows(Words(part.column("text"))).anchor_places() for part in slices(batch)]
            for row, cells in enumerate(_cells(np.concatenate(found) if found else np.zeros(0, np.uint64), bits)):
                cells = np.sort(cells)
                cells = cells[np.concatenate((np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2]))]  # two of a kind say enough
                blocks, begin = np.unique(cells >> np.uint64(16), return_index=True)
                low = cells.astype(np.uint16)
                parts = [x.tobytes() for x in np.split(low, begin[1:])] if len(blocks) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks.astype(np.int64) + (row << (bits - 16)), pa.int64()), pa.array(parts, pa.binary())], ["block", "cells"])

    def merge(key: tuple[pa.Scalar, ...], batches: pa.Table) -> pa.Table:
        counts = np.zeros(1 << 16, np.int64)
        for cells in batches.column("cells"):
            counts += np.bincount(np.frombuffer(cells.as_py(), np.uint16), minlength=1 << 16)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "repeated": pa.array([np.packbits(counts > 1).tobytes()], pa.binary())})

    blocks = docs.select("text").mapInArrow(sketch, "block long, cells binary").groupBy("block").applyInArrow(merge, "block long, repeated binary")
    out = np.zeros((ROWS << (bits - 16), 1 << 13), np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block] = np.frombuffer(row.repeated, np.uint8)
    return out.reshape(ROWS, -1)


def _maybe_repeated(anchors: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    bits = (sketch.shape[1] * 8).bit_length() - 1
    out = np.ones(len(anchors), bool)
    for row, cells in zip(sketch, _cells(anchors, bits)):
        out &= (row[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return out


def _in_text(windows: Windows, chosen: np.ndarray) -> np.ndarray:
    """Hashes of chosen windows, mixed with the number of their text in the slice."""
    with np.errstate(over="ignore"):
        return mixed(windows.hash[chosen] + windows.text[chosen].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _first_in_text(windows: Windows, chosen: np.ndarray) -> np.ndarray:
    """Those of the chosen windows that start first among equal ones of their text."""
    return chosen[np.sort(np.unique(_in_text(windows, chosen), return_index=True)[1])]


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` of every document, with the words kept
    joined by single spaces.

    Null and empty texts have no words.  Documents with a null id come after all
    others.  Rows that share an id (all null ids do) have the same place in the
    order, so passages repeated only between them stay.  Texts of fewer than 20
    words stay whole.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("id"), F.col(text).alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_BITS, max(FEWEST_BITS, (n_bytes // 7).bit_length()))
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                windows = Windows(Words(part.column("text")))
                chosen = _first_in_text(windows, np.flatnonzero(_maybe_repeated(windows.anchor, sketch.value)))
                ids = np.asarray(part.column("id"))[windows.text[chosen]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows.hash[chosen].view(np.int64)), pa.array(windows.check()[chosen]), pa.array(ids)], ["hash", "check", "id"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                windows = Windows(words)
                chosen = np.flatnonzero(_maybe_repeated(windows.anchor, sketch.value))
                first = np.zeros(len(windows.start), bool)
                first[_first_in_text(windows, chosen)] = True
                owned = part.column("owned")
                of = np.repeat(np.arange(len(owned)), np.asarray(owned.value_lengths().fill_null(0)))
                with np.errstate(over="ignore"):
                    own = mixed(owned.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) + of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                later = chosen[~(first[chosen] & np.isin(_in_text(windows, chosen), own))]
                edge = np.zeros(len(words.text) + 1, np.int64)
                np.add.at(edge, windows.start[later], 1)
                np.add.at(edge, windows.start[later] + WINDOW, -1)
                kept = np.cumsum(edge)[:-1] == 0
                n_kept = np.bincount(words.text[kept], minlength=part.num_rows)
                texts = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n_kept))), pa.int32()), words.flat.filter(pa.array(kept)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts.astype(np.int64)), pa.array((words.counts - n_kept).astype(np.int64)),
                     pa.compute.binary_join(texts, " ")], ["id", "n_words", "n_removed", "kept"])

    windows = docs.mapInArrow(candidates, "hash long, check int, id long")
    # The earliest document of each window owns it; the others drop it.
    owners = windows.groupBy("hash", "check").agg(F.min("id").alias("id"))
    owned = owners.groupBy("id").agg(F.collect_list("hash").alias("owned"))
    cleaned = docs.join(owned, "id", "left").select("id", "text", "owned").mapInArrow(clean, "id long, n_words long, n_removed long, kept string")
    return cleaned.select(F.when(F.col("id") != LAST_ID, F.col("id")).alias("doc_id"), "n_words", "n_removed", "kept")


def strip_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages found earlier in the corpus:
    ``doc_id, n_words, n_removed, kept_sha256`` (of the words kept, joined by single spaces)."""
    cleaned = without_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
