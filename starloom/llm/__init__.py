"""Preparation of text corpora for language-model training: filters, deduplication, counts, mixing and packing."""
