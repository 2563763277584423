"""Preparation of training corpora: deduplication, search, mixing, packing and cleaning.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the runnable
queries over a folder of tables.
"""
