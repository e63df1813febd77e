"""Operators that prepare text corpora for language-model training.

The modules take DataFrames and parameters; each also has one function of
``(spark, location)`` that applies the operator with production parameters to
the corpus tables (``documents``, ``labels``, ``benchmark``, ``pages``) in a
folder. Nothing outside this package imports it.
"""
