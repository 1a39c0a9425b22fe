"""Session helpers: where a job may write its own intermediate results."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When it is unset, a local session uses its SQL warehouse folder instead, and it
    is registered as the checkpoint folder so ``DataFrame.checkpoint`` works.  A
    cluster must name a folder that all its machines share.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_clickstar_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a derived table feeds several branches of a job: it is computed
    once, and a lost executor re-reads it instead of recomputing its lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: While a table is written, Spark deletes the query's shuffle files once it has ended, and hands
#: texts to Python in small batches, of which both sides hold several at a time.
WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}

#: Folders of the tables that ``stored`` has written and ``discard`` has not deleted.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder and go on from the written table.

    Nothing reads the shuffles of the write afterwards, so their disk is freed at once.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, purpose)
    before = {name: spark.conf.get(name) for name in WHILE_WRITING}
    try:
        for name, value in WHILE_WRITING.items():
            spark.conf.set(name, value)
        rows.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    table = spark.read.schema(rows.schema).parquet(folder)
    _written[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Free the disk of tables that ``stored`` returned, once nothing derived from them is still to be computed.

    Any other table is left alone.
    """
    for table in tables:
        folder = _written.pop(table, None)
        if folder:
            jvm = table.sparkSession.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state (the ids a feed has emitted) in RocksDB on executor
    disk instead of executor memory, unless the session names a provider.
    Call before starting a stream; a query keeps the provider it started with."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"


def use_small_splits(spark: SparkSession) -> None:
    """Read files in splits of at most 16 MB, unless the session names a size.

    Payloads take far longer to parse than to read.  Spark's own splits are about as many as
    the cores, often a few more, and these few then keep most cores waiting."""
    if not spark.conf.get(SPLIT_CONF, None):
        spark.conf.set(SPLIT_CONF, "16m")
