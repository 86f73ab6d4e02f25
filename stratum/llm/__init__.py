"""Preparing documents for language-model training: deduplication, scoring, extraction, archives and mixing."""
