"""Preparing text for language-model training: deduplication, filtering, scoring, tokenising and packing."""
