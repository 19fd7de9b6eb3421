"""Corpus preparation for language-model training: extraction, deduplication, filtering and tokens."""
