"""Operators for preparing text corpora: deduplication, search, scanning, scoring, mixing and tokens."""
