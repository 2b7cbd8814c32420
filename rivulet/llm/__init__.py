"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator over Spark DataFrames; ``queries`` applies them
to the stored tables. Nothing else in the library imports this package.
"""
