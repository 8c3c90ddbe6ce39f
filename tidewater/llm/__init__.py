"""Corpus preparation for language-model training: near duplicates, scoring, mixing, encoding.

Each module holds one operator over DataFrames. ``jobs`` has the ready-made queries over a folder
of tables.
"""
