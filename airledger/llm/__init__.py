"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
every operator follows these conventions:

- Only the documented columns are read, so other columns may have any name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Text is never truncated, regardless of length.
- Every input row gets a result, even with a null or duplicate id. Empty input gives empty output.

Intermediate results are checkpointed to ``spark.checkpoint.dir``, so they survive executor loss.
"""
