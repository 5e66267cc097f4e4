"""Corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and search.

Operators take a DataFrame with `doc_id` and `text` and read no other columns unless documented. The following rules
apply to all operators, in addition to those in their own docstrings:

- Null text is treated as an empty string. Text is never truncated.
- Per-document results have one row per input row, even for null `doc_id` values or duplicate rows.
- Empty input produces an empty result with the usual schema.
- Extra columns never collide with an operator's own: per-document results omit them, and operators that return
  documents pass them through unchanged.

Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only reruns its in-flight tasks.
"""
