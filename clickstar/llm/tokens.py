"""Words of Arrow batches as flat arrays, for operators that work on word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in slices of about this many bytes, so that memory does not grow with the batch.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most`` bytes of text, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0))
    parts = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class Words:
    """Words (runs of anything but ASCII blanks) of several texts in one flat array.

    ``flat`` holds the words in order, ``starts`` the index of each text's first
    word and, last, the number of all words, ``text`` the text of each word.
    A null text has no words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        if lower:
            texts = pc.ascii_lower(texts)
        lists = pc.ascii_split_whitespace(texts)
        flat = lists.flatten()
        real = np.asarray(pc.greater(pc.binary_length(flat), 0))  # blanks at either end leave an empty string
        offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.flat = flat.filter(pa.array(real))
        self.starts = np.concatenate(([0], np.cumsum(real)))[offsets]
        self.counts = np.diff(self.starts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same on every machine."""
        coded = self.flat.dictionary_encode()
        if not len(coded):
            return np.zeros(0, np.uint64)
        return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(words: np.ndarray, n: int, seed: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A 64-bit hash of the ``n`` words from each place on (``len(words) - n + 1`` of them)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = len(words) - n + 1
    out, base = np.zeros(total, np.uint64), np.uint64(seed)
    with np.errstate(over="ignore"):
        for k in range(n):
            out = out * base + words[k:k + total]
        return mixed(out)
