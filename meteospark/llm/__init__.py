"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of documents; ``queries`` applies them
to a stored ``documents`` table.  Nothing else in the library imports this package.
"""
