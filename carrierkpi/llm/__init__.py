"""Preparing text corpora for language-model training: filters, de-duplication, scoring and mixing."""
