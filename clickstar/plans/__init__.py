"""Jobs over a folder of tables.  Each public job takes a SparkSession and the
folder holding the input tables (``<folder>/<name>.parquet``) plus its own
parameters, and returns a DataFrame."""
