"""Each stage of the corpus pipeline on made-up documents whose extra columns carry names the stages use."""

import random

import pytest

import corpus_pipeline

EXTRA = ["text_hash", "leaked_id", "staying_id", "row", "hash", "id"]


def text(seed, n=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, text("item", 30)), (2, None)], "item_id long, text string").write.parquet(root + "/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (6, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(root + "/labels.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, text(1)), (2, text(1) + " more"), (2, text(1) + " more"), (3, f"{text(3)} {text('item', 30)} {text(4)}"), (4, None), (5, ""), (6, "too short"), (None, text(7))]
    return spark.createDataFrame([(*r, "en", f"s{i % 2}", *[i] * len(EXTRA)) for i, r in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in EXTRA))


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert stage(spark, docs.where("false"), folder).count() == 0
    return sorted((r.doc_id or 0 for r in out.collect()))


def test_quality_rules_reject_short_documents(spark, docs, folder):
    assert set(kept(corpus_pipeline.quality_rules, spark, docs, folder)) <= {0, 1, 2, 3}


def test_near_copies_leave_one_document(spark, docs, folder):
    assert kept(corpus_pipeline.near_copies, spark, docs, folder) == [0, 1, 3, 4, 5, 6]


def test_decontamination_drops_the_leaking_document(spark, docs, folder):
    assert kept(corpus_pipeline.decontamination, spark, docs, folder) == [0, 1, 2, 2, 4, 5, 6]


def test_mixing_takes_whole_documents(spark, docs, folder):
    assert set(kept(corpus_pipeline.mixing, spark, docs, folder)) <= {0, 1, 2, 3, 4, 5, 6}


def test_sharding_numbers_every_document(spark, docs, folder):
    rows = corpus_pipeline.sharding(spark, docs, folder).collect()
    assert len(rows) == 8 and len({(r.shard, r.slot) for r in rows}) == 8
