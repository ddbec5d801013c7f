"""Preparing text corpora for language-model training: tokens, duplicates, language, packing, search.

Every module holds one operator as functions of DataFrames, and the ready-to-run job
``job(spark, folder)`` that applies it to ``<folder>/documents.parquet``. Operators select the
columns they name and ignore all others, so extra columns never clash. Unless a docstring says
otherwise, a null text counts as an empty one and repeated rows are separate documents.
"""
