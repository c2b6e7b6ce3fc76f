"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: quality and toxicity scores, source mixing,
fingerprints, near-duplicate groups, recurring lines, tokenizers, token files
and web archives. ``queries`` applies them to the corpus tables.
"""
