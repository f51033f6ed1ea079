"""Preparation of text and embedding corpora: filtering, deduplication, scoring, encoding and packing."""
