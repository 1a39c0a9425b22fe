"""clickstar: a Spark-native clickstream-to-star-schema loader.

Raw topic records (a Kafka topic, or Parquet files of the same envelope) are
decoded, parsed against a fixed event schema, filtered to product-detail views,
de-duplicated and split into four dimensions and one fact table.  The same
DataFrame transformations serve one-shot batch loads, Structured Streaming
micro-batches, audits of the topic and reports over the warehouse.
"""

__version__ = "0.1.0"
