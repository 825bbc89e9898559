"""Functions for generating slugs and surrogate keys."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    translate,
)

from tidemark.functions.columns import ColumnOrName, as_column

# Maps every character whose Unicode lowercase form contains an ASCII letter to that letter.
_UPPERCASE_LETTERS = (
    string.ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_LETTERS = string.ascii_lowercase + "ik"

_SLUG_REPLACEMENTS = (("[ -]+", "_"), ("[^a-z0-9_]+", ""), ("^(?=[0-9])", "_"))


def slugify(text: ColumnOrName) -> Column:
    """Convert text to a safe column or directory name of a-z, 0-9 and underscores, in any locale.

    Spaces and hyphens become underscores, other characters are removed, and a leading digit is
    prefixed with an underscore. Null input returns an empty string.
    """
    cleaned = translate(coalesce(text, lit("")), _UPPERCASE_LETTERS, _LOWERCASE_LETTERS)
    for pattern, replacement in _SLUG_REPLACEMENTS:
        cleaned = regexp_replace(cleaned, pattern, replacement)
    return cleaned


def slug(text: str) -> str:
    """Apply the `slugify` rules to a Python string, such as a column name."""
    cleaned = text.translate(str.maketrans(_UPPERCASE_LETTERS, _LOWERCASE_LETTERS))
    for pattern, replacement in _SLUG_REPLACEMENTS:
        cleaned = re.sub(pattern, replacement, cleaned)
    return cleaned


def surrogate_key(fields: Sequence[ColumnOrName], null_text: str = "_null_") -> Column:
    """Return the MD5 hash of the fields cast to strings and joined with hyphens.

    Nulls are replaced with `null_text`. Engines format doubles differently, so cast them to decimal
    first if keys must match across engines.
    """
    parts = [
        coalesce(as_column(field).cast("string"), lit(null_text)) for field in fields
    ]
    return md5(concat_ws("-", *parts))
