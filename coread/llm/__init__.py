"""Text corpus preprocessing for language model training.

The operators extract, filter, deduplicate, redact, mix and pack documents. Unless documented
otherwise, an operator returns each input row exactly once, with its results as additional columns.
A result column overwrites an input column of the same name; all other columns pass through unchanged.

Nothing else in ``coread`` depends on this package.
"""
