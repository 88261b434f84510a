"""Text preprocessing for language-model training: filtering, deduplication, token counting and batching.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a `text` column,
and handles edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest text is kept.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result.
"""
