"""Operators that prepare large text corpora for language-model training.

Each module holds one operator over a table of documents, pages or messages,
with its job function of ``(spark, data_dir)`` beside it.  Nothing outside this
subpackage imports it.
"""
