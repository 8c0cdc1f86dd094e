"""Corpus preparation for LLM training: archive handling, filtering, deduplication, tokenization and sharding.

Nothing else in the library depends on this package. Its operators take documents: any DataFrame with an
integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated. Invalid UTF-8 bytes are decoded
  as U+FFFD.
- Every input row gets its own result, including duplicate rows and rows with a null id.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect the result. Operators that return documents pass them through, and a column
  added by an operator overwrites any existing column with the same name.
"""
