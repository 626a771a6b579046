"""Corpus preparation for language-model training: deduplication, sharding, mixing, tokenising and text screening."""
