"""Preparing text collections for language-model training.

Each module holds one operator of general use and the job that applies it
to a table: quality rules, main-text extraction, fingerprints, repeated
passages, packing, language-model scores, near copies, shards, URL filters
and source mixing.
"""
