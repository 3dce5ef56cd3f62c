"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as an empty string, other columns are ignored regardless of name, each input row
produces one output row even if its id is null or duplicated, and empty input produces empty output.
Documents are always processed whole, so task memory scales with the longest document rather than
the dataset size.

Nothing else in the library depends on this package.
"""
