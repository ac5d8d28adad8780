"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (`doc_id`, `text` and whatever other
columns it carries) and returns a DataFrame. The function at the end of each module
that takes `(spark, folder)` applies the operator to `<folder>/documents.parquet`.
"""
