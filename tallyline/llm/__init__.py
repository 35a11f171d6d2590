"""Preparation of text corpora for language-model training: scoring, deduplication, mixing and packing."""
