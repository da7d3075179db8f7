"""Operators that prepare a corpus for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators follow these conventions:

- NULL text is treated as empty, and text is never truncated.
- A NULL ``doc_id`` sorts last. Rows with the same id but different text are distinct documents,
  and rows with the same id and text get the same result.
- Functions named ``with_...`` preserve all rows and columns and add their output columns,
  overwriting any of the same name. Other columns are never modified, regardless of their names.
- Empty input produces an empty DataFrame with the usual output schema.
"""
