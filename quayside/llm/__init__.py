"""Operators that turn a table of documents into training data for a language model.

A document has a ``doc_id`` and a ``text``. Unless documented otherwise, an operator returns one row
per input row, including duplicate rows and null ids, and no rows for an empty table. Other columns
pass through, but an input column with the same name as an output column is overwritten.
"""
