"""Preparing text for language-model training: cleaning, deduplication, scoring, mixing and formatting.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder. Nothing else in the library imports this package.
"""
