"""Operators that prepare text and vector corpora for training language models.

Every module holds one operator with a general interface plus one query function
``(spark, folder) -> DataFrame`` that applies it to a whole table with production parameters.
"""
