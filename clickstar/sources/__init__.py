"""Inputs: topic records (batch or stream) and stored tables."""
