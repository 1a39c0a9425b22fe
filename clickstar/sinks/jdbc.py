"""Star-schema tables in a JDBC database.

Facts are appended straight from the executors.  A dimension merge writes the
batch to a staging table from the executors, then runs one set-based statement
that merges it into the target inside a transaction; only SQL text passes
through the Spark driver, never rows.  The merge statement has a PostgreSQL
form (``INSERT ... ON CONFLICT``) and a standard ``MERGE`` form.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickstar.schema import DIMENSION_COLUMNS, DIMENSION_KEYS


def postgres_merge_sql(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in keys)
    action = f"DO UPDATE SET {updates}" if updates else "DO NOTHING"
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({', '.join(keys)}) {action}"
    )


def standard_merge_sql(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    inserts = ", ".join(f"s.{c}" for c in columns)
    matched = f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} {matched}"
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({inserts})"
    )


@dataclass
class JdbcWarehouse:
    """Connection settings: ``url`` plus properties such as user, password and driver."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    dialect: str = "postgresql"
    write_partitions: int | None = None
    batch_size: int = 10000

    def _writer(self, df: DataFrame):
        if self.write_partitions:
            df = df.coalesce(self.write_partitions)
        return df.write.option("batchsize", str(self.batch_size))

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows from the executors (at most ``write_partitions`` connections)."""
        self._writer(df).jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def execute(self, spark: SparkSession, statements: list[str]) -> None:
        """Run statements in one transaction on a driver-side connection."""
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            if k != "driver":
                props.setProperty(k, v)
        if "driver" in self.properties:
            jvm.java.lang.Class.forName(self.properties["driver"])
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.execute(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    def merge(self, df: DataFrame, table: str, keys: list[str], columns: list[str], batch_id: int) -> None:
        """Upsert ``df`` into ``table`` by ``keys``: stage, merge, drop the stage.
        Re-running the same batch gives the same table."""
        staging = f"{table}_stage_{batch_id}"
        self._writer(df.select(*columns)).jdbc(self.url, staging, mode="overwrite", properties=dict(self.properties))
        build = postgres_merge_sql if self.dialect == "postgresql" else standard_merge_sql
        self.execute(df.sparkSession, [build(table, staging, keys, columns), f"DROP TABLE {staging}"])

    def write_table(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Merge the four dimensions by their keys; append any other table."""
        if name in DIMENSION_KEYS:
            self.merge(df, name, DIMENSION_KEYS[name], DIMENSION_COLUMNS[name], batch_id)
        else:
            self.append(df, name)
