"""Preparing text corpora for language-model training: scoring, de-duplication, screening, tokenising, packing."""
