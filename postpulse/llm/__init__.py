"""Preparing text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with its own
parameters; ``queries`` applies them to the tables of a data folder.
"""
