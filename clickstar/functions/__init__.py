"""Column expressions: payload decoding and parsing, epoch handling, URL and
option formatting, and rule-based user-agent labels.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
