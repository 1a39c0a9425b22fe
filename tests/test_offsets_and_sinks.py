"""Offset bookkeeping for restarts, and the JDBC merge statements."""

import json
from clickstar.sinks.jdbc import postgres_merge_sql, standard_merge_sql

LOG_SCHEMA = "batch_id long, partition int, start_offset long, end_offset long, status string, committed_at timestamp"


def _log(spark, rows):
    return spark.createDataFrame([(b, p, s, e, st, None) for b, p, s, e, st in rows], LOG_SCHEMA)


def test_merge_statements():
    pg = postgres_merge_sql("dim_product", "dim_product_stage_3", ["product_id"], ["product_id", "url"])
    assert pg == (
        "INSERT INTO dim_product (product_id, url) SELECT product_id, url FROM dim_product_stage_3 "
        "ON CONFLICT (product_id) DO UPDATE SET url = EXCLUDED.url"
    )
    std = standard_merge_sql("dim_time", "s1", ["date", "hour"], ["date", "hour", "day_of_week"])
    assert std.startswith("MERGE INTO dim_time t USING s1 s ON t.date = s.date AND t.hour = s.hour ")
    assert "WHEN MATCHED THEN UPDATE SET day_of_week = s.day_of_week" in std
    assert std.endswith("WHEN NOT MATCHED THEN INSERT (date, hour, day_of_week) VALUES (s.date, s.hour, s.day_of_week)")
