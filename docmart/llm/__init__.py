"""Preparation of text corpora for training: cleaning, filtering, deduplication and mixing.

Each module holds one operator on DataFrames of documents, pages or vectors and a small function
``(spark, folder)`` that applies it to the Parquet tables of a folder.
"""
