"""Operators for preparing text corpora: deduplication, quality rules, mixing, tokenising, scoring."""
