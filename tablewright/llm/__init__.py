"""Operators for preparing language-model training data on Spark.

Sharding, pseudonyms, web archives, substring and line deduplication,
near-duplicate groups, benchmark decontamination, toxicity scoring, sequence
packing and exact vector search. Nothing else in the library imports this
subpackage.
"""
