"""Corpus preparation for language-model training: scoring, deduplication, extraction, packing and mixing."""
