"""From raw documents to training shards, one written table after another.

Each stage is a function of the session, the documents so far and the folder of
input tables, and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickstar.llm.decontamination import without_leaks
from clickstar.llm.jaccard import one_of_each
from clickstar.llm.mixing import mix
from clickstar.llm.quality import fit_on_labels, judge
from clickstar.llm.sharding import assign_shards
from clickstar.session import stored
from clickstar.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge(docs, fit_on_labels(docs, read_table(spark, folder, "labels"))).where("kept").select("doc.*")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity of 0.8 or more."""
    return one_of_each(docs, shingle=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix(docs, ["doc_id", "text"])


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their training shard and their number in it."""
    return assign_shards(docs, ["doc_id", "text"])


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each to what the one before wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
