"""The star schema stored as Parquet files, replaced in one step.

Layout under ``root``::

    data/<table>/<level>-<id>/part=<part>/   rows of one part of a table, never changed
    snapshots/<number>.json                  the folders that make up every table

Dimensions are cut into parts by a hash of their key, facts by event day.  A
change writes new folders for the parts it touches and then one new snapshot, whose
appearance commits it: readers see all of a change or nothing, a crash leaves the
tables as they were, and folders of untouched parts stay in use.  Earlier snapshots
keep their files, so a load can be undone.

One job at a time may change a warehouse; a second one fails at its commit.  The
file system must rename files in one step, as HDFS and local disks do.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickstar.functions import epochs
from clickstar.operators.facts import LoadTime, load_time
from clickstar.operators.merge import merge_by_key
from clickstar.schema import DIMENSION_KEYS, DIMENSION_ORDER, DIMENSION_SCHEMAS, FACT_SCHEMA, OPTION_FIELDS
from clickstar.sinks import files
from clickstar.sources.tables import table_path

FACT_TABLE = "fact_views"
OPTION_TABLE = "fact_view_options"
LOAD_LOG = "load_log"

LOAD_LOG_SCHEMA = (
    "batch_id bigint, offset_ranges array<struct<partition:int,start_offset:bigint,end_offset:bigint>>, n_records bigint, "
    + ", ".join(f"n_{name} bigint" for name in [*DIMENSION_ORDER, FACT_TABLE]) + ", loaded_at timestamp"
)

OPTION_TABLE_SCHEMA = "_id string, position int, " + ", ".join(f"{name} string" for name in OPTION_FIELDS)

#: Ending of the table that holds every value a dimension ever had, and since when.
HISTORY = "_history"

SCHEMAS = {**DIMENSION_SCHEMAS, **{name + HISTORY: f"{schema}, valid_from timestamp" for name, schema in DIMENSION_SCHEMAS.items()}, FACT_TABLE: FACT_SCHEMA, OPTION_TABLE: OPTION_TABLE_SCHEMA, LOAD_LOG: LOAD_LOG_SCHEMA}

#: Parts of each dimension.
BUCKETS = 16

#: Once a part has so many folders of one level, they become one of the next.
MERGE_AT = 16

#: The part that holds rows of any kind: tables taken over as they are, until they are rewritten.
MIXED = ""

NO_DAY = "none"


@dataclass
class Seed:
    """Tables a warehouse starts from: ``<folder>/<prefix><name>.parquet``."""

    folder: str
    prefix: str = "dw_"

    def tables(self) -> dict[str, dict[str, list[str]]]:
        return {name: {MIXED: [table_path(self.folder, self.prefix + name)]} for name in [*DIMENSION_ORDER, FACT_TABLE]}


def part_of(name: str) -> Column:
    """The part of a row: its event day, or the bucket of its key."""
    name = name.removesuffix(HISTORY)
    if name == FACT_TABLE:
        return F.coalesce(F.date_format(epochs.utc_date(F.col("time_stamp")), "yyyy-MM-dd"), F.lit(NO_DAY))
    if name in (OPTION_TABLE, LOAD_LOG):
        return F.lit("all")
    return F.pmod(F.xxhash64(*DIMENSION_KEYS[name]), F.lit(BUCKETS)).cast("string")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: Seed | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    # -- snapshots ------------------------------------------------------------
    def _snapshot_file(self, number: int) -> str:
        return f"{self.root}/snapshots/{number}.json"

    def snapshot(self) -> dict:
        """The newest committed state.  A new warehouse has the tables of its seed, or none."""
        hint = f"{self.root}/snapshots/newest"
        # The hint is written after the commit, so it may lag behind or be empty.
        number = int((files.exists(self.spark, hint) and files.read_text(self.spark, hint)) or 0)
        while files.exists(self.spark, self._snapshot_file(number + 1)):
            number += 1
        if number:
            return json.loads(files.read_text(self.spark, self._snapshot_file(number)))
        return {"number": 0, "before": None, "last_batch": None, "appended": [], "tables": self.seed.tables() if self.seed else {}}

    def commit(self, snapshot: dict) -> None:
        """Make ``snapshot``, built on the state of its number, the newest one."""
        number = snapshot["number"] + 1
        target, draft = self._snapshot_file(number), f"{self.root}/snapshots/draft-{uuid.uuid4().hex}"
        files.write_text(self.spark, draft, json.dumps({**snapshot, "number": number}))
        if files.exists(self.spark, target) or not files.rename(self.spark, draft, target):
            raise RuntimeError(f"another job has changed {self.root} in the meantime")
        files.write_text(self.spark, f"{self.root}/snapshots/newest", str(number))

    def change(self) -> Change:
        return Change(self)

    # -- reads ----------------------------------------------------------------
    def read(self, name: str, tables: dict | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """A stored table, or only some of its parts; without any files it has no rows."""
        stored = (self.snapshot()["tables"] if tables is None else tables).get(name, {})
        if parts is None:
            return self._files(name, [folder for folders in stored.values() for folder in folders])
        parts = list(parts)
        rows = self._files(name, [folder for part in parts for folder in stored.get(part, [])])
        return rows.unionByName(self._files(name, stored[MIXED]).where(part_of(name).isin(parts))) if MIXED in stored else rows

    def _files(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else self.spark.createDataFrame([], SCHEMAS[name])

    def dimension(self, name: str) -> DataFrame:
        return self.read(name)

    def facts(self) -> DataFrame:
        return self.read(FACT_TABLE)

    def has_batch(self, batch_id: int) -> bool:
        """Whether a load batch is committed.  Batch ids rise, so none below the last one is open."""
        last = self.snapshot()["last_batch"]
        return last is not None and batch_id <= last

    def versions(self, name: str) -> DataFrame:
        """Every value of a dimension whose history is kept, with the time it held
        (``valid_from``, ``valid_to``; NULL where unknown or still open)."""
        following = Window.partitionBy(*DIMENSION_KEYS[name]).orderBy(F.asc_nulls_first("valid_from"))
        return self.read(name + HISTORY).withColumn("valid_to", F.lead("valid_from").over(following))

    def appended_facts(self) -> DataFrame:
        """The facts that the last load batch appended."""
        return self._files(FACT_TABLE, self.snapshot()["appended"])

    def loaded_facts(self) -> DataFrame:
        """The facts in files of this warehouse, without those still read from its seed."""
        stored = self.snapshot()["tables"].get(FACT_TABLE, {})
        return self._files(FACT_TABLE, [folder for part, folders in stored.items() if part != MIXED for folder in folders])

    def load_log(self) -> DataFrame:
        """One row per committed load batch: its offsets, the rows it wrote and its load time."""
        return self.read(LOAD_LOG)

    def batch_log(self) -> DataFrame:
        """The loaded offset ranges, in the columns of a commit log."""
        ranges = self.load_log().select("batch_id", F.explode("offset_ranges").alias("r"), F.lit("committed").alias("status"), F.col("loaded_at").alias("committed_at"))
        return ranges.select("batch_id", "r.partition", "r.start_offset", "r.end_offset", "status", "committed_at")

    # -- undo -----------------------------------------------------------------
    def undo_from(self, batch_id: int) -> None:
        """Go back to the tables from before load batch ``batch_id``, and all changes since."""
        now = state = self.snapshot()
        while state["last_batch"] is not None and state["last_batch"] >= batch_id and state["before"] is not None:
            state = json.loads(files.read_text(self.spark, self._snapshot_file(state["before"]))) if state["before"] else state["first"]
        if state is not now:
            self.commit({**state, "number": now["number"]})


class Change:
    """New contents for some tables of a warehouse, which :meth:`commit` makes visible together."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.before = warehouse.snapshot()
        self.state = copy.deepcopy(self.before)
        self.tables = self.state["tables"]

    def _folder(self, name: str, level: int) -> str:
        return f"{self.warehouse.root}/data/{name}/{level}-"

    def _write(self, name: str, rows: DataFrame, level: int = 0) -> dict[str, list[str]]:
        """Write rows to new folders and return those of each part."""
        folder = self._folder(name, level) + uuid.uuid4().hex[:12]
        # Few files for each part; a large part is split over several tasks.
        rows.withColumn("part", part_of(name)).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        return {d.removeprefix("part="): [f"{folder}/{d}"] for d in files.list_dirs(self.warehouse.spark, folder) if d.startswith("part=")}

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        return self.warehouse.read(name, self.tables, parts)

    def rewrite(self, name: str, rows: DataFrame, parts: Iterable[str] | None = None) -> None:
        """Replace the given parts of a table, or all of it, with ``rows``, which belong to these parts."""
        stored, parts = self.tables.get(name, {}), None if parts is None else list(parts)
        kept = {} if parts is None else {part: folders for part, folders in stored.items() if part not in (*parts, MIXED)}
        if parts is not None and MIXED in stored:
            rows = rows.unionByName(self.warehouse.read(name, {name: {MIXED: stored[MIXED]}}).where(~part_of(name).isin(parts)))
        self._add(kept, self._write(name, rows))
        self.tables[name] = kept

    @staticmethod
    def _add(table: dict[str, list[str]], written: dict[str, list[str]]) -> None:
        for part, folders in written.items():
            table[part] = table.get(part, []) + folders

    def keep_history(self, name: str) -> None:
        """From now on, keep the earlier values of a dimension too; those it has now began at an unknown time."""
        if name + HISTORY not in self.tables:
            self.append(name + HISTORY, self.read(name).withColumn("valid_from", F.lit(None).cast("timestamp")))

    def merge(self, name: str, rows: DataFrame, load_ts: LoadTime = None) -> int:
        """Merge rows with unique keys into a dimension and return their number.

        Only parts in which a row is new or differs are written again, so merging the
        same rows twice writes nothing.  If the dimension's history is kept, each such
        row opens a version at the load time."""
        keys = DIMENSION_KEYS[name]
        values = F.struct(*[c for c in rows.columns if c not in keys])
        known = self.read(name).select(*keys, values.alias("_stored"))
        compared = rows.withColumn("_part", part_of(name)).join(known, keys, "left")
        differs = F.col("_stored").isNull() | ~values.eqNullSafe(F.col("_stored"))
        counts = compared.groupBy("_part").agg(F.count("*").alias("n"), F.count_if(differs).alias("differing")).collect()
        if touched := [r["_part"] for r in counts if r.differing]:
            if name + HISTORY in self.tables:
                self.append(name + HISTORY, compared.where(differs).select(*rows.columns, load_time(load_ts).alias("valid_from")))
            self.rewrite(name, merge_by_key(self.read(name, touched), rows.where(part_of(name).isin(touched)), keys), touched)
        return sum(r.n for r in counts)

    def append(self, name: str, rows: DataFrame) -> list[str]:
        """Add rows to a table and return the folders that hold them."""
        written = self._write(name, rows)
        self._add(self.tables.setdefault(name, {}), written)
        self._merge_folders(name)
        return [folder for folders in written.values() for folder in folders]

    def _merge_folders(self, name: str) -> None:
        """Turn many small folders of a part into one, so that reads don't slow down with every load."""
        table, level = self.tables[name], 0
        while True:
            full = {part: small for part, folders in table.items() if len(small := [f for f in folders if f.startswith(self._folder(name, level))]) >= MERGE_AT}
            if not full:
                break
            merged, level = self._write(name, self.warehouse.read(name, {name: full}), level + 1), level + 1
            for part, small in full.items():
                table[part] = [f for f in table[part] if f not in small] + merged[part]

    def commit(self, batch_id: int | None = None, appended: list[str] | None = None) -> None:
        """Make the change visible, as that of load batch ``batch_id`` if it is one.  Without any difference nothing is written."""
        if batch_id is not None:
            self.state |= {"last_batch": batch_id, "appended": appended or []}
        if self.state != self.before:
            self.state["before"] = self.before["number"]
            if not self.before["number"]:
                self.state["first"] = self.before
            self.warehouse.commit(self.state)
