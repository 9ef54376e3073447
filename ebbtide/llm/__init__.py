"""Operators that turn raw documents into training data for language models.

Documents are rows with a `text` column and, where an identifier is needed, a `doc_id`. Nothing else in the
library depends on this subpackage. See `README.md` in this directory for the operators and usage examples.
"""
