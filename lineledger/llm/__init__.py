"""Operators for preparing text corpora: deduplication, quality, language, extraction, sharding, packing."""
