"""Preparation of text corpora for language-model training: filters, duplicates, shards, tokens.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each one to a folder of Parquet tables.
"""
