"""Prepare text corpora for language-model training: cleaning, deduplication, search and packing.

Nothing else in the library depends on this package. Its operators take DataFrames, read only their
documented columns, and treat null text as an empty string.
"""
