"""Operators that turn raw web text into training data for language models.

Document tables have an integer ``doc_id`` and a ``text`` column. All operators follow these rules
and document any additional behavior:

- Null text is treated as empty, and texts are never truncated.
- Other columns are never read, so their names and nulls have no effect. Filters pass them through.
- Empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
