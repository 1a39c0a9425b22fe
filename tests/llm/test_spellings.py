"""Spelling variants against brute force on made-up words."""

import random
import re
import zlib
from collections import Counter
from itertools import product

from clickstar.llm.spellings import Acceptor, near_words, one_edit_apart, variants, vocabulary


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_acceptor_is_minimal_and_composition_finds_all_pairs():
    words = sorted({"".join(w) for n in range(1, 5) for w in product("abc", repeat=n) if hash_of(w) % 3})
    acceptor = Acceptor(words)
    assert len(set((f, tuple(sorted(m.items()))) for f, m in zip(acceptor.final, acceptor.moves))) == len(acceptor.final)
    assert set(one_edit_apart(acceptor)) == {(a, b) for a in words for b in words if one_apart(a, b)}


def hash_of(letters):
    return zlib.crc32("".join(letters).encode())


def test_near_words_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("aàbÿ") for _ in range(rng.randint(6, 9))) for _ in range(700)} | {"x" * 6, "x" * 7, "x" * 2000, "x" * 1999}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert sorted(map(tuple, found.collect())) == sorted((a, b) for a in words for b in words if a != b and one_apart(a, b))


def test_forms_and_roots(spark):
    rows = [("colour", 1000), ("colours", 200), ("coloura", 200), ("colourb", 5), ("colur", 90), ("coloor", 201), ("letters", 9), ("betters", 9)]
    found = {r.word: tuple(r)[1:] for r in variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found["colours"] == ("colour", "colour", 200, 3, 1000)
    assert found["coloor"] == (None, "coloor", 201, 1, None)
    assert found["letters"] == (None, "letters", 9, 1, None)
    chain = spark.createDataFrame([("aaaaaaaa"[k:] + "bbbbbbbb"[:k], 10 ** (k + 1)) for k in range(8)], "word string, n long")
    assert {r.root for r in variants(chain).collect()} == {"abbbbbbb"}
    assert variants(chain.where("false")).count() == 0


def test_counts_after_misspelling(spark):
    texts = [(i, "Straße ÉCOLE×öffnen; Wörter-bücher Buchstabe " * 3) for i in range(300)] + [(None, "Buchstabe " * 9), (3, None), (3, "")]
    counts = Counter()
    for i, text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            code = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            counts[word if code % 7 else word[:code % len(word)] + word[code % len(word) + 1:]] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    rows = spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, word int")
    assert {r.word: r.n for r in vocabulary(rows, one_in=7).collect()} == expected
    assert vocabulary(rows.where("false")).count() == 0
