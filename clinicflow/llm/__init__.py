"""Preparation of language-model training data: cleaning, matching, encoding and packing of text corpora."""
