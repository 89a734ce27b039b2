"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame of documents (by default with the columns ``doc_id`` and
``text``) and works on whole texts.  Ready-made jobs over a ``documents`` table are
functions of ``(spark, data_dir)`` in the same module as their operator.
"""
