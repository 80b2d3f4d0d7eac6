"""Preparing text for language-model training: filtering, deduplication, scoring, tokenizing and packing.

Every operator takes and returns DataFrames. Jobs that run one over the tables
``documents``, ``conversations`` or ``embeddings`` of a folder take
``(spark, tables_dir)``.
"""
