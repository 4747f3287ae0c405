"""Preparation of language-model training data: deduplication, filtering,
privacy, chat formatting, vector search and sequence packing.

Each module holds one operator with a general interface and a thin job
``(spark, data_dir)`` that applies it to the landed tables.
"""
