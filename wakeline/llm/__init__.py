"""Operators that turn a corpus into training data for language models.

All operators follow these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty.
- An operator reads only the columns listed in its docstring, so extra input columns cannot cause
  name collisions.
- Per-document results have one row per input row and omit the text. ``doc_id`` and ``text_hash``
  form the join key back to the input, even when ids are null or duplicated.
- Empty input produces an empty result.
- Intermediate tables are written to ``spark.checkpoint.dir`` so that they survive executor loss.
"""
