"""Text corpus preparation for language-model training: clean, deduplicate, mix and tokenize.

All operators follow these conventions, with the implications noted in each docstring:

- Null text is treated as empty, and text is never truncated. Task memory scales with the longest
  single text, not with partition size.
- `doc_id` may be null or duplicated. Each row is evaluated individually, based on its own text.
- Extra columns never affect an operator, regardless of their names; filters pass them through.
- Empty input produces an empty result with the usual schema.
"""
