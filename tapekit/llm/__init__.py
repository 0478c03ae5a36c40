"""Preparation of text corpora for language-model training: dedup, filters, search and tokenization."""
