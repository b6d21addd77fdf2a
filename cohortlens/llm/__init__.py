"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenizing and sharding.

Each module holds one operator as DataFrame -> DataFrame functions; ``jobs``
holds the runnable jobs of (spark, tables_dir).
"""
