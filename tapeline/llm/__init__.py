"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, null text is treated as empty, other columns are ignored regardless of
name, and empty input produces empty output. Text length is limited only by Spark's row size.
"""
