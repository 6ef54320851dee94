"""Preparation of text corpora for language-model training: privacy and
secret scans, deduplication, decontamination, toxicity, mixing, sharding and
token files. Nothing else in the library imports this package."""
