"""Operators that filter, deduplicate, score and pack a text corpus for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text``, and follows these rules:

- Null text is treated as empty, and text is never truncated on input, regardless of length.
- Each row is a document. Duplicate rows, duplicate ids and null ids are preserved and get their own result.
- An empty DataFrame produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name; filters return the input
  columns unchanged. No other column names are reserved.
"""
