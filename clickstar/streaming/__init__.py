"""Structured Streaming jobs: the micro-batch warehouse load, debug taps, the
topic relay and streaming feeds built from the same DataFrame operators as the
batch jobs."""
