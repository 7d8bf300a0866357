"""Word tokens as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator: any run of characters other than ASCII letters, digits and underscore
# (the ASCII-only \W class), applied after Unicode lower-casing.
NON_WORD = "[^a-z0-9_]+"


def tokens(line: Column | str) -> Column:
    """Array of the line's lower-case tokens, empty pieces dropped."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.split(F.lower(c), NON_WORD), lambda t: F.length(t) > 0)
