"""Company name matching and normalization. Case folding applies to ASCII letters only."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional legal suffixes of company names.
LEGAL_FORMS = ("inc", "llc", "ltd", "gmbh", "co", "corp")

_ASCII_SEPARATORS = r"[\p{ASCII}&&[^a-z0-9]]+"


def _build_alternation_regex(terms: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, terms))})" if terms else "(?!)"


def contains_any(name_col: str, substrings: Sequence[str]) -> Column:
    """Check whether `name_col` contains any of `substrings`, even inside a word."""
    return F.col(name_col).rlike(f"(?i){_build_alternation_regex(substrings)}")


def contains_word(name_col: str, words: Sequence[str]) -> Column:
    """Check whether `name_col` contains any of `words` with no ASCII letter on either side."""
    return F.col(name_col).rlike(
        f"(?i)(?<![a-z]){_build_alternation_regex(words)}(?![a-z])"
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse runs of ASCII punctuation and whitespace to single spaces, and trim it."""
    return F.trim(F.regexp_replace(ascii_lower(name), _ASCII_SEPARATORS, " "))


def name_key(name: Column | str) -> Column:
    """Build a match key by normalizing a name and stripping its legal suffix: "ACME, Inc." becomes "acme"."""
    return F.regexp_replace(
        normalize_name(name), rf"(?:^| ){_build_alternation_regex(LEGAL_FORMS)}\z", ""
    )
