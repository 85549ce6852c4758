"""Text corpus preparation for language-model training: extraction, scanning, filtering, deduplication and mixing.

Operators read the ``doc_id`` and ``text`` columns of a documents DataFrame, or the ``page_id``, ``url`` and ``html``
columns of a pages DataFrame. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Null ids are passed through like any other id, and duplicate input rows produce duplicate output rows.
- Empty input produces an empty result with the usual schema.
- Extra columns never collide with an operator's own: reports ignore them, and filters pass them through unchanged.
"""
