"""Shared column expressions used by the operators."""

from quire.functions.columns import (
    WHITESPACE,
    author_names,
    book_type,
    category_names,
    fold_text,
    lead_year,
    trim_outer,
)

__all__ = [
    "WHITESPACE",
    "author_names",
    "book_type",
    "category_names",
    "fold_text",
    "lead_year",
    "trim_outer",
]
