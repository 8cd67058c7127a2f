"""Operators that prepare text corpora for training language models.

Each operator is a module of DataFrame transformations; ``queries`` applies them to the corpus
tables in a data folder. The rest of the library does not depend on this package.
"""
