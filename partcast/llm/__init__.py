"""Text preprocessing for language-model training: filter, deduplicate, scrub, mix and tokenise.

Document operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- IDs may be null or duplicated. Rows are identified by the composite key (``doc_id``, ``text``).
- Operators that add columns overwrite input columns with the same names. Operators that only filter
  or rewrite rows return exactly the input columns.

Nothing else in partcast depends on this package.
"""
