"""Languages of a text, word by word.

The script of a word narrows its languages to those written in it.  Letter groups
learned from labelled texts score each word for each language, and the best path
over all words, with a penalty for every switch, cuts the text into spans.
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
from pyspark.sql import Window as W

from clickstar.llm.tokens import Words, slices
from clickstar.llm.viterbi import viterbi
from clickstar.sources.tables import read_table

#: First code points of Unicode ranges and the script from there on.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, "other"), (0x20000, "han"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})

#: Labelled texts learned from, of each language.
SAMPLE = 500
#: Letter groups are counted in this many cells.
CELLS = 1 << 16
#: Cost of a change of language, as a logarithm of likelihood, and most that one word may say for or against a language.
SWITCH, MOST_EVIDENCE = 12.0, 6.0
UNKNOWN = "und"


def letter_groups(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all groups of 2 to 4 bytes of each word (with a blank at each end), and the word of each."""
    joined = pc.binary_join_element_wise("", words, "", " ").cast(pa.binary())
    data = np.frombuffer(b"".join(joined.to_pylist()), np.uint8).astype(np.uint32)
    word = np.repeat(np.arange(len(words)), np.asarray(pc.binary_length(joined)))
    cells, owners, code = [], [], data
    for n in (2, 3, 4):
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint32(0x01000193) ^ data[n - 1:]
        inside = word[:len(code)] == word[n - 1:]
        mixed = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
        cells.append(mixed[inside].astype(np.int64) % CELLS)
        owners.append(word[:len(code)][inside])
    return (np.concatenate(cells), np.concatenate(owners)) if cells else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def word_scripts(words: pa.Array) -> np.ndarray:
    """Number of the script of each word's first letter; -1 for a word without letters."""
    letters = pc.struct_field(pc.extract_regex(words, r"(?P<letter>\p{L})"), "letter").dictionary_encode()
    begins = np.array([code for code, _ in SCRIPTS])
    known = [SCRIPT_NAMES.index(SCRIPTS[np.searchsorted(begins, ord(x), side="right") - 1][1]) for x in letters.dictionary.to_pylist()]
    at = np.asarray(letters.indices.fill_null(len(known)))
    return np.array([*known, -1])[at]


@dataclass
class Model:
    languages: list[str]
    groups: np.ndarray  # cells x languages: log likelihood of a letter group
    written: np.ndarray  # scripts x languages: whether the language uses the script

    def spans(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of the texts, the language of each, and whether it has letters."""
        words = Words(texts, lower=False)
        coded = words.flat.dictionary_encode()
        distinct = pc.utf8_lower(coded.dictionary)
        cells, owners = letter_groups(distinct)
        scores = np.column_stack([np.bincount(owners, self.groups[cells, k], minlength=len(distinct)) for k in range(len(self.languages))]).astype(np.float64)
        scores = np.maximum(scores - scores.max(1, initial=-np.inf, keepdims=True), -MOST_EVIDENCE)
        scripts = word_scripts(distinct)
        # A script that no language was learned in says nothing.
        candidates = self.written | ~self.written.any(1, keepdims=True)
        scores = np.where((scripts >= 0)[:, None], np.where(candidates[scripts], scores, -2 * MOST_EVIDENCE), 0.0)
        at = coded.indices.to_numpy()
        moves = -SWITCH * (1 - np.eye(len(self.languages)))
        return words, viterbi(scores[at], words.starts, moves), (scripts >= 0)[at]


def learn(texts: list[str], languages: list[str]) -> Model:
    """Count letter groups and scripts of labelled texts, every language weighing the same."""
    names = sorted(set(languages))
    counts, written = np.ones((CELLS, len(names))), np.zeros((len(SCRIPT_NAMES), len(names)))
    for text, language in zip(texts, languages):
        words = pc.utf8_lower(Words(pa.array([text], pa.string())).flat)
        counts[:, names.index(language)] += np.bincount(letter_groups(words)[0], minlength=CELLS)
        scripts = word_scripts(words)
        written[:, names.index(language)] += np.bincount(scripts[scripts >= 0], minlength=len(SCRIPT_NAMES))
    return Model(names, np.log(counts / counts.sum(0)), written > 0.02 * written.sum(0))


def learn_from(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from up to ``sample`` rows (doc_id, text, lang) of each language, the same ones at every run."""
    turn = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = docs.where("lang is not null and text is not null").select("doc_id", "lang").withColumn("nth", F.row_number().over(turn)).where(F.col("nth") <= sample)
    rows = docs.join(ids.select("doc_id", "lang"), ["doc_id", "lang"]).orderBy("lang", "doc_id").collect()
    return learn([r.text for r in rows], [r.lang for r in rows])


def label_languages(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``(doc, language, share, spans)``.

    ``doc`` holds the row's own columns but the text, whatever their names.
    ``spans`` lists runs of words of one language as (language, first word, number of
    words); ``language`` is the one with most words that have letters, and ``share``
    its part of them.  A text that is null or has no letter is ``und``, with share 0.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("doc"), F.col(text).alias("text"))
    span = T.StructType([T.StructField("language", T.StringType()), T.StructField("first", T.LongType()), T.StructField("n_words", T.LongType())])
    schema = T.StructType([whole.schema["doc"], T.StructField("language", T.StringType()), T.StructField("share", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part in slices(batch, most=16 << 20):
                if not model.languages:
                    words, labels, lettered = Words(part.column("text")), np.zeros(0, np.int8), np.zeros(0, bool)
                    n_words, per = np.zeros(part.num_rows), np.zeros((part.num_rows, 1))
                else:
                    words, labels, lettered = model.spans(part.column("text"))
                    k = len(model.languages)
                    per = np.bincount(words.text[lettered] * k + labels[lettered], minlength=part.num_rows * k).reshape(-1, k)
                    n_words = per.sum(1)
                best = np.where(n_words > 0, per.argmax(1), len(model.languages))
                new = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (words.text[1:] != words.text[:-1])))) if len(labels) else np.zeros(0, int)
                spans = pa.StructArray.from_arrays([
                    names.take(pa.array(labels[new].astype(np.int64))), pa.array((new - words.starts[words.text[new]]).astype(np.int64)),
                    pa.array(np.diff([*new, len(labels)]).astype(np.int64))], ["language", "first", "n_words"])
                ends = np.concatenate(([0], np.cumsum(np.bincount(words.text[new], minlength=part.num_rows))))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc"), names.take(pa.array(best)), pa.array(per.max(1) / np.maximum(1, n_words)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)], ["doc", "language", "share", "spans"])

    return whole.mapInArrow(run, schema)


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the documents that are not held
    out: ``doc_id, held_out, lang_pred, score, n_spans``."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_from(docs.where(~held_out).select("doc_id", "text", "lang"))
    labelled = label_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return labelled.select("doc.doc_id", "doc.held_out", F.col("language").alias("lang_pred"), F.col("share").alias("score"), F.size("spans").alias("n_spans"))
