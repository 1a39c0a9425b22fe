"""Which documents are worth keeping, judged line by line.

A linear-chain conditional random field labels the lines of a text as content or
boilerplate: each line is judged by its own looks and by its neighbours' labels.
A document stays when enough of its words stand in content lines.  The field is
fitted here, on a bounded sample of documents with a quality label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.llm.tokens import Words, gram_hashes, mixed, slices
from clickstar.llm.viterbi import viterbi
from clickstar.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
#: Labelled documents of each quality that the field is fitted on, and lines taken of each.
SAMPLE, SAMPLE_LINES = 1000, 60
#: Least share of words in content lines.
CONTENT_SHARE = 0.5
#: Rules that need no model: fewest words, and most percent of words in repeated three-word windows.
FEWEST_WORDS, MOST_REPEATED = 50, 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Lines:
    """Counts of several texts and the features of their lines, in one flat array."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "")
        n = len(texts)
        self.words = words = Words(texts)
        upto = lambda values: np.concatenate(([0], np.cumsum(values)))
        lists = pc.split_pattern(texts, "\n")
        flat, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.starts, self.text = offsets, np.repeat(np.arange(n), np.diff(offsets))
        self.n_words = np.asarray(pc.count_substring_regex(flat, r"[^\x20\x09-\x0D]+")).astype(np.int64)
        first_word = upto(self.n_words)

        symbols = np.asarray(pc.count_substring_regex(flat, SYMBOLS)).astype(np.int64)
        self.n_symbols = np.add.reduceat(symbols, offsets[:-1]) if n else symbols
        chars = upto(np.asarray(pc.utf8_length(words.flat)).astype(np.int64))
        self.word_chars = np.diff(chars[words.starts])

        coded = np.asarray(flat.dictionary_encode().indices).astype(np.uint64)
        key = mixed(coded + (self.text.astype(np.uint64) << np.uint64(32)))
        again = np.ones(len(key), bool)
        again[np.unique(key, return_index=True)[1]] = False
        again &= self.n_words > 0
        self.n_dup_lines = np.bincount(self.text[again], minlength=n)

        repeated = self._repeated_words(words)
        self.n_repeat_words = np.bincount(words.text[repeated], minlength=n)

        size = np.maximum(1, self.n_words)
        capitals = np.asarray(pc.count_substring_regex(flat, r"\p{Lu}\p{Lu}")).astype(np.int64)
        digits = np.asarray(pc.count_substring_regex(flat, r"[0-9]")).astype(np.int64)
        self.features = np.column_stack([
            np.ones(len(size)), symbols / size > 0.1, symbols / size > 0.4, capitals / size > 0.5, digits / size > 0.5,
            np.diff(upto(repeated)[first_word]) / size > 0.5, np.diff(chars[first_word]) / size > 12, self.n_words < 4, self.n_words == 0, again,
        ]).astype(np.float64)

    @staticmethod
    def _repeated_words(words: Words) -> np.ndarray:
        """Whether each word stands in a three-word window found twice or more in its text."""
        grams = gram_hashes(words.hashes(), 3)
        start = np.flatnonzero(words.text[:len(grams)] == words.text[2:2 + len(grams)])
        with np.errstate(over="ignore"):
            keys = mixed(grams[start] + words.text[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
        start = start[count[which] > 1]
        out = np.zeros(len(words.text), bool)
        for k in range(3):
            out[start + k] = True
        return out


@dataclass
class Field:
    """A fitted field over two labels, 0 for boilerplate and 1 for content."""

    weights: np.ndarray  # features x labels
    moves: np.ndarray  # label x next label

    def content(self, lines: Lines) -> np.ndarray:
        """Share of each text's words in lines labelled as content; 1 for a text without words."""
        labels = viterbi(lines.features @ self.weights, lines.starts, self.moves)
        n = len(lines.starts) - 1
        held = np.bincount(lines.text, lines.n_words * labels, minlength=n)
        return np.where(lines.words.counts > 0, held / np.maximum(1, lines.words.counts), 1.0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def fit_field(texts: list[str], good: list[bool], steps: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> Field:
    """Fit the field by gradient ascent on the likelihood of the lines' labels.

    Lines take the label of their document.  Without documents of both kinds the
    field calls every line content.
    """
    if len(set(good)) < 2:
        return Field(np.zeros((10, 2)) + [0.0, 1.0], np.zeros((2, 2)))
    lines = Lines(pa.array(texts))
    n, longest = len(texts), min(SAMPLE_LINES, int(np.diff(lines.starts).max()))
    at = lines.starts[:-1, None] + np.arange(longest)
    real = at < lines.starts[1:, None]
    x = lines.features[np.where(real, at, 0)] * real[..., None]
    gold = np.eye(2)[np.asarray(good, int)]
    weights, moves = np.zeros((x.shape[2], 2)), np.zeros((2, 2))
    speed = [np.zeros_like(weights), np.zeros_like(moves)]
    for _ in range(steps):
        scores = x @ weights
        ahead, back = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = scores[:, 0]
        for t in range(1, longest):
            ahead[t] = np.where(real[:, t, None], scores[:, t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1), ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            back[t] = np.where(real[:, t + 1, None], _log_sum(moves + (scores[:, t + 1] + back[t + 1])[:, None, :], 2), back[t + 1])
        total = _log_sum(ahead[-1], 1)
        share = np.exp(ahead + back - total[None, :, None]) * real.T[..., None]
        up = np.einsum("ntf,tnl->fl", x, gold[None] * real.T[..., None] - share)
        joint = np.exp(ahead[:-1, :, :, None] + moves + (scores.transpose(1, 0, 2)[1:] + back[1:])[:, :, None, :] - total[None, :, None, None])
        pairs = real.T[1:, :, None, None]
        turn = ((gold[:, :, None] * gold[:, None, :])[None] * pairs - joint * pairs).sum((0, 1))
        for value, gradient, seen in ((weights, up / n - shrink * weights, speed[0]), (moves, turn / n - shrink * moves, speed[1])):
            seen += gradient ** 2
            value += rate * gradient / np.sqrt(seen + 1e-8)
    return Field(weights, moves)


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit a field on up to ``sample`` documents of each quality (0 and 1) in ``labels``,
    the same ones at every run."""
    chosen = None
    for quality in (0, 1):
        part = labels.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "quality")
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * sample ids.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").orderBy("doc_id").collect()
    return fit_field([r.text for r in rows], [r.quality == 1 for r in rows])


def judge(docs: DataFrame, field: Field, text: str = "text", content_share: float = CONTENT_SHARE) -> DataFrame:
    """Every row of ``docs`` as ``(doc, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, content, base_failed, kept)``.

    ``doc`` holds the row's own columns, whatever their names.  ``content`` is the
    share of words in content lines.  A null or empty text has no words, which is
    too few to be kept.
    """
    whole = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                lines = Lines(part.column("text"))
                n_words = lines.words.counts
                failed = (n_words < FEWEST_WORDS) | (100 * lines.n_repeat_words > MOST_REPEATED * n_words)
                content = field.content(lines)
                counts = [n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), *[pa.array(c.astype(np.int64)) for c in counts], pa.array(content), pa.array(failed), pa.array(~failed & (content >= content_share))],
                    ["doc", *COUNTS, "content", "base_failed", "kept"])

    schema = T.StructType([whole.schema["doc"], *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("content", T.DoubleType()),
                           T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())])
    return whole.mapInArrow(run, schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = judge(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
    return judged.select("doc.doc_id", *COUNTS, "base_failed", "kept", "content")
