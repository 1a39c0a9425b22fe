"""Schemas of the topic envelope, the event payload and the star-schema tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a message-topic source (Spark's Kafka source uses the same names).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

OPTION_FIELDS = ["option_label", "option_id", "value_label", "value_id"]

OPTION_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(name, T.StringType()) for name in OPTION_FIELDS])
)

# The 21 fields of one click event, in payload-schema order.  Every field is
# nullable; a JSON value of the wrong type parses to NULL for that field only.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("user_id_db", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("api_version", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("local_time", T.StringType()),
        T.StructField("show_recommendation", T.StringType()),
        T.StructField("current_url", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("recommendation", T.BooleanType()),
        T.StructField("utm_source", T.BooleanType()),
        T.StructField("utm_medium", T.BooleanType()),
        T.StructField("collection", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("option", OPTION_SCHEMA),
        T.StructField("id", T.StringType()),
    ]
)

EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# The event type the warehouse load keeps.
VIEW_EVENT_TYPE = "view_product_detail"

# Columns of the fact table, in table order.
FACT_COLUMNS = [
    "_id",
    "api_version",
    "collection",
    "current_url",
    "device_id",
    "email_address",
    "ip",
    "local_time",
    "option",
    "product_id",
    "referrer_url",
    "store_id",
    "time_stamp",
    "user_agent",
    "inserted_at",
]

# Column types of the fact table.
FACT_SCHEMA = ", ".join(f"{c} {({'time_stamp': 'bigint', 'inserted_at': 'timestamp'}).get(c, 'string')}" for c in FACT_COLUMNS)

# Event fields the fact table stores (everything but the load time).
FACT_EVENT_FIELDS = FACT_COLUMNS[:-1]

# Natural keys of the four dimensions (type-1: attributes are overwritten).
DIMENSION_KEYS = {
    "dim_time": ["date", "hour"],
    "dim_product": ["product_id"],
    "dim_referrer": ["referrer_url"],
    "dim_user_agent": ["user_agent"],
}

DIMENSION_COLUMNS = {
    "dim_time": ["date", "hour", "day_of_week"],
    "dim_product": ["product_id", "url"],
    "dim_referrer": ["referrer_url", "domain_name"],
    "dim_user_agent": ["user_agent", "browser", "os"],
}

# Column types of the dimensions, for one that has no rows yet.
DIMENSION_SCHEMAS = {
    "dim_time": "date date, hour int, day_of_week string",
    "dim_product": "product_id string, url string",
    "dim_referrer": "referrer_url string, domain_name string",
    "dim_user_agent": "user_agent string, browser string, os string",
}

# Dimensions are written before facts, in this order.
DIMENSION_ORDER = ["dim_time", "dim_product", "dim_referrer", "dim_user_agent"]
