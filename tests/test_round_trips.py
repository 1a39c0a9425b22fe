"""Jobs without reference SQL, checked by exact round trips."""

import datetime as dt

from pyspark.sql import functions as F

from clickstar.plans.inputs import Inputs
from clickstar.plans.star import StarBatch
from clickstar.plans.star_schema import star_schema
from clickstar.sources.topic import read_records
from clickstar.streaming.taps import tap_raw
from tests.compare import rows_of

LOAD_TS = dt.datetime(2026, 6, 1)


def test_tap_raw_is_the_payload_text(spark, odd, scratch):
    got = tap_raw(spark, odd, out_dir=scratch + "/tap")
    records = read_records(spark, odd)
    assert got.count() == records.count()
    # NULL stays NULL, empty stays empty, and every valid UTF-8 payload comes back byte for byte.
    joined = got.join(records.select("partition", "offset", "value").withColumnRenamed("value", "raw"), ["partition", "offset"])
    assert joined.where(F.col("raw").isNull() != F.col("value").isNull()).count() == 0
    valid = joined.where(F.is_valid_utf8(F.col("raw").cast("string")))
    assert valid.where(F.col("value").cast("binary") != F.col("raw")).count() == 0
    assert joined.where((F.length("raw") == 0) & (F.col("value") != "")).count() == 0


def test_star_schema_rows_are_the_tables(spark, small):
    result = star_schema(spark, small, load_ts=LOAD_TS)
    inputs = Inputs(spark, small)
    tables = StarBatch(inputs.views(), inputs.rules, LOAD_TS).tables()
    counts = {r[0]: r[1] for r in result.groupBy("table_name").count().collect()}
    assert counts == {name: df.count() for name, df in tables.items()}
    for name, df in tables.items():
        back = result.where(F.col("table_name") == name).select(
            F.from_json("row_text", df.schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r")
        ).select("r.*")
        assert sorted(rows_of(back)) == sorted(rows_of(df)), name
