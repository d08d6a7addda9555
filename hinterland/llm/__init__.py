"""Operators for preparing text corpora: deduplication, filtering, counting and mixing."""
