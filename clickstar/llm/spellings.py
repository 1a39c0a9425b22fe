"""Grouping spelling variants: words of the corpus that differ in one character.

The vocabulary is an acceptor, a minimised automaton of its words.  Composed with a
transducer that makes exactly one edit, and with the acceptor again, it accepts the
pairs of words that are one edit apart, which are then read off its paths.

The automaton of a whole vocabulary would not fit one machine.  Two words one edit
apart agree in their first or in their last half, though, so there is one automaton
for each half and length, whose initial state lies behind the shared half; words that
share their last half are read backwards.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import stored
from clickstar.sources.tables import read_table

#: Words of fewer letters or fewer occurrences are not looked at; a form is so many times as frequent as its variants.
SHORTEST, RAREST, RATIO = 6, 5, 5

#: One in so many distinct words of a document loses a letter, chosen by a hash; this puts known misspellings into the corpus.
MISSPELT = 199

#: Counts of so many words are held before they are passed on.
HELD = 200_000

LETTERS = "a-zÀ-ÿ"


def misspelt(word: str, start: int, one_in: int) -> str:
    """``word`` without one of its letters if its hash, continued from ``start``, says so."""
    code = zlib.crc32(word.encode(), start)
    at = code % len(word)
    return word if code % one_in else word[:at] + word[at + 1:]


def vocabulary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", one_in: int | None = None) -> DataFrame:
    """``(word, n)`` of words with at least ``SHORTEST`` letters and ``RAREST`` occurrences.

    Words are runs of Latin letters; only A to Z are lower-cased.  Null and empty
    texts have none.  With ``one_in``, about one of so many words of each document
    is misspelt; a null id reads as no text there.
    """
    run = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for name, text in zip(batch.column("name"), pc.ascii_lower(pc.fill_null(batch.column("text"), ""))):
                found = Counter(run.findall(text.as_py()))
                if one_in:
                    start = zlib.crc32(f"{name.as_py()}:".encode())
                    for word, n in found.items():
                        totals[misspelt(word, start, one_in)] += n
                else:
                    totals.update(found)
            if len(totals) >= HELD:
                yield _counted(totals)
                totals.clear()
        yield _counted(totals)

    named = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    counts = named.mapInArrow(count, "word string, n long").where(F.length("word") >= SHORTEST)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= RAREST)


def _counted(totals: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["word", "n"])


class Acceptor:
    """The minimal automaton that accepts the given words (sorted, each once).

    ``final`` says for each state whether a word may end there, ``moves`` which
    state each letter leads to; states with the same continuations are one.
    """

    def __init__(self, words: Iterable[str]):
        self.final: list[bool] = []
        self.moves: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[str, list]] = [("", [False, {}])]
        before = ""
        for word in words:
            shared = next((k for k, (a, b) in enumerate(zip(word, before)) if a != b), min(len(word), len(before)))
            self._close(path, shared + 1)
            path.extend((letter, [False, {}]) for letter in word[shared:])
            path[-1][1][0] = True
            before = word
        self._close(path, 1)
        self.initial = self._state(*path[0][1])

    def _close(self, path: list, depth: int) -> None:
        """Settle the states that no later word can change."""
        while len(path) > depth:
            letter, state = path.pop()
            path[-1][1][1][letter] = self._state(*state)

    def _state(self, final: bool, moves: dict[str, int]) -> int:
        state = self._known.setdefault((final, tuple(moves.items())), len(self.final))
        if state == len(self.final):
            self.final.append(final)
            self.moves.append(moves)
        return state


def one_edit_apart(words: Acceptor) -> Iterator[tuple[str, str]]:
    """Pairs of accepted words ``(a, b)`` where one inserted, deleted or replaced letter makes ``b`` of ``a``.

    A state of the composition is a state of the acceptor for ``a``, one for ``b``, and
    whether the edit has been made.  A pair that several edits give comes as often.
    """
    open_paths = [(words.initial, words.initial, False, None)]
    while open_paths:
        a, b, edited, path = open_paths.pop()
        if edited and words.final[a] and words.final[b]:
            yield _read(path)
        moves_a, moves_b = words.moves[a], words.moves[b]
        for letter, to in moves_a.items():
            if letter in moves_b:
                open_paths.append((to, moves_b[letter], edited, (path, letter, letter)))
            if not edited:
                open_paths.append((to, b, True, (path, letter, "")))
                open_paths.extend((to, other, True, (path, letter, x)) for x, other in moves_b.items() if x != letter)
        if not edited:
            open_paths.extend((a, to, True, (path, "", letter)) for letter, to in moves_b.items())


def _read(path: tuple | None) -> tuple[str, str]:
    a, b = [], []
    while path:
        path, x, y = path
        a.append(x)
        b.append(y)
    return "".join(reversed(a)), "".join(reversed(b))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)`` for all pairs of ``words`` (word) that are one edit apart, both ways round."""
    pieces = []
    # A pair meets under the length of its shorter word, so a word stands under its own length and the one below.
    for shorter in (F.length("word"), F.length("word") - 1):
        half = F.floor(shorter / 2).cast("int")
        back = F.reverse("word")
        pieces.append(words.select(shorter.alias("length"), F.lit(False).alias("backwards"), F.substring("word", F.lit(1), half).alias("half"), F.substring("word", half + 1, F.length("word")).alias("rest")))
        pieces.append(words.select(shorter.alias("length"), F.lit(True).alias("backwards"), F.substring(back, F.lit(1), shorter - half).alias("half"), F.substring(back, shorter - half + 1, F.length("word")).alias("rest")))
    rows = pieces[0].unionByName(pieces[1]).unionByName(pieces[2]).unionByName(pieces[3])
    initial = ["length", "backwards", "half"]

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple[str, str]] = []
        for (_, backwards, half), group in groupby(listed, key=lambda row: row[:3]):
            rests = [row[3] for row in group]
            if len(rests) > 1:
                for pair in set(one_edit_apart(Acceptor(rests))):
                    a, b = (half + rest for rest in pair)
                    out.append((a[::-1], b[::-1]) if backwards else (a, b))
            if len(out) >= 10_000:
                yield _paired(out)
                out = []
        yield _paired(out)

    return rows.repartition(*initial).sortWithinPartitions(*initial, "rest").mapInArrow(pairs, "word string, near string").distinct()


def _paired(pairs: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a for a, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string())], ["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form reached from each word of ``forms`` (word, form).

    Forms are ever more frequent, so there is no circle.  Each turn doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``words`` (word, n).

    The form of a word is the most frequent of its near words (of equally frequent
    ones the first by code point), if ``ratio`` times as frequent as the word itself.
    The root is the end of the chain of forms.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")), "forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of ``documents`` with the word it is a variant of, after a few
    words have been misspelt: ``word, form, root, n, n_near, form_n``."""
    return variants(vocabulary(read_table(spark, folder, "documents"), one_in=MISSPELT))
