"""Preparing text corpora for language-model training: licence scans, sharding,
decontamination, archive audits, quality and language labels, de-duplication and
mixing.  Nothing outside this package imports it."""
