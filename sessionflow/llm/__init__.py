"""Preparation of text corpora for language-model training: filters, scans, deduplication, packing."""
