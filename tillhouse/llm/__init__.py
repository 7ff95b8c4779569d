"""Prepare text corpora for language model training: filter, deduplicate, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they all follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Ids may be null or duplicated. Null ids sort last, and rows with the same id are distinguished
  by their text.
- Other columns pass through unchanged, whatever their names, except that a result column
  overwrites an input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""
