"""Large groups of near copies against brute force on made-up texts."""

import random

import pytest

from clickstar.llm.jaccard import similar_documents
from clickstar.session import checkpoint_root, discard, stored
from clickstar.sinks.files import exists, list_dirs


def brute_force(texts, shingle, percent):
    sets = {i: {tuple(w[k:k + shingle]) for k in range(max(1, len(w) - shingle + 1))} for i, t in texts if (w := t.split())}
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("shingle, percent, edits", [(3, 90, 5), (5, 80, 6)])
def test_groups_with_outliers_equal_brute_force(spark, shingle, percent, edits):
    rng = random.Random(percent)
    texts = []
    for group in range(2):
        base = [f"group{group}word{rng.randrange(300)}" for _ in range(150)]
        for _ in range(300):
            words = list(base)
            for _ in range(rng.randint(0, edits)):
                words[rng.randrange(len(words))] = f"own{rng.randrange(10 ** 6)}"
            texts.append((len(texts), " ".join(words)))
    rows = spark.createDataFrame([(*t, 0, "x") for t in texts], "doc_id long, text string, component int, own string")
    found = {r.doc_id: r.component_id for r in similar_documents(rows, shingle=shingle, percent=percent).collect()}
    expected = brute_force(texts, shingle, percent)
    assert found == expected and len(set(expected.values())) > 4


def test_tables_between_steps_are_freed(spark, docs):
    root = checkpoint_root(spark)
    before = set(list_dirs(spark, root))
    found = similar_documents(docs)
    left = {name.rsplit("-", 1)[0] for name in set(list_dirs(spark, root)) - before}
    # Only what the result is still read from stays: no shingles, entries or pairs.
    assert left <= {"set-ids", "components", "edges"}
    assert found.count() == 11


def test_only_tables_of_this_run_are_freed(spark, scratch):
    spark.range(3).write.parquet(scratch + "/given")
    given, own = spark.read.parquet(scratch + "/given"), stored(spark.range(3), "own")
    folder = own.inputFiles()[0].rsplit("/", 1)[0]
    discard(given, own)
    assert exists(spark, scratch + "/given") and not exists(spark, folder)
