"""Text corpus preprocessing for language model training.

Cleaning: :mod:`html_extraction`, :mod:`quality`, :mod:`secret_scan`.
Deduplication: :mod:`exact_dedup`, :mod:`simhash`, :mod:`repeated_passages`, :mod:`embedding_dedup`.
Training input: :mod:`chat`, :mod:`byte_bpe`, :mod:`packing`.

Per-document operators are column functions. The others take a DataFrame and read only the
columns they need, so extra input columns cannot cause name collisions.
"""
