"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

All operators read ``doc_id`` and ``text`` from a table of documents and follow these conventions:

- Null text is treated as an empty string. Texts are always processed in full.
- Malformed UTF-8 is read as U+FFFD. Text that is passed through unmodified keeps its original bytes.
- A document is identified by its id and text together. Rows with the same id but different texts
  are different documents, and duplicates on both columns get the same result.
- Other columns are never read, regardless of their names. Operators that filter or edit documents
  pass them through unchanged.
- Empty input produces empty output.
"""
