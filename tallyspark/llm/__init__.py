"""Preparation of text and embedding corpora for language-model training."""
