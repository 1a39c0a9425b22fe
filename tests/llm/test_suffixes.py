"""Removal of repeated byte strings against brute force on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from clickstar.llm.suffixes import multikey_order, without_repeats


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        yield len(b), sum(gone), spans, bytes(x for x, y in zip(b, gone) if not y)


def removed(spark, texts, length):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, core int, doc string").repartition(5)
    return [tuple(r)[1:4] + (bytes(r.kept),) for r in sorted(without_repeats(docs, length=length).collect())]


@pytest.mark.parametrize("length", [16, 40, 97])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(length // 2, 5 * length))) for _ in range(12)]
    piece = lambda: rng.choice(passages)[rng.randint(0, length // 2):] if rng.random() < 0.6 else "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, length)))
    texts = ["".join(piece() for _ in range(rng.randint(0, 6))) for _ in range(300)]
    texts += [None, "", "a" * 500, "a" * 300, "ab" * 200, texts[3], texts[3], "x" * (length - 1), "y" * length]
    assert removed(spark, texts, length) == list(brute_force(texts, length))


def test_one_passage_in_many_texts_fills_several_buckets(spark):
    passage = "".join(random.Random(1).choice("abcdefgh ") for _ in range(700))
    texts = [f"{i:03}{passage}{i % 7}{i:03}" for i in range(400)] + [passage[:399] + "!" + passage[400:]]
    assert removed(spark, texts, 400) == list(brute_force(texts, 400))


def test_repeated_rows_and_null_ids(spark):
    text = "".join(random.Random(2).choice("abcdefgh ") for _ in range(500))
    docs = spark.createDataFrame([(None, text), (None, text), (7, "short"), (7, None)], "doc_id long, text string")
    rows = sorted(tuple(r)[:4] for r in without_repeats(docs).fillna(-1, "doc_id").collect())
    assert rows == [(-1, 500, 500, 1), (-1, 500, 500, 1), (7, 0, 0, 0), (7, 5, 0, 0)]
    assert without_repeats(docs.where("false")).count() == 0
    with pytest.raises(ValueError):
        without_repeats(docs, length=8)


def test_later_tokens_only_order_ties():
    rng = np.random.default_rng(3)
    tokens = [rng.integers(0, 4, 500) for _ in range(3)]
    order = multikey_order(*tokens)
    assert [tuple(t[i] for t in tokens) for i in order] == sorted(zip(*tokens))
    assert len(multikey_order(np.zeros(0, np.int64), np.zeros(0, np.int64))) == 0
