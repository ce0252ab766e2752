"""Operators for preparing text corpora: archives, filters, near-duplicates, search and packing."""
