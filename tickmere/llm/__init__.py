"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and encoding.

Each operator is a DataFrame transformation in its own module. :mod:`tickmere.llm.queries`
applies them to a directory of tables. Nothing else in the library depends on this package.
"""
