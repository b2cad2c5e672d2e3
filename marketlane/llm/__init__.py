"""Preparing text corpora for language-model training: filters, near-duplicate joins, mixing, packing and output."""
