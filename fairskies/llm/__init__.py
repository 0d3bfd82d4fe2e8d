"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators handle edge cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Rows with a null id cannot be referenced and are dropped.
- Rows with the same id are deduplicated into one document, keeping the maximum text.
- Ties between documents are broken by the smaller id.
- Extra columns never affect the result, regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
