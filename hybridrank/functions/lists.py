"""List literals held as text, such as ``['Action', 'Slice of Life']``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a list literal before it is split: brackets and apostrophes.
LIST_LITERAL_CHARS = r"[\[\]']"
LIST_SEPARATOR = ", "


def clean_list_literal(c: Column) -> Column:
    """Delete every ``[``, ``]`` and apostrophe; null stays null."""
    return F.regexp_replace(c, LIST_LITERAL_CHARS, "")


def split_list(c: Column) -> Column:
    """Split cleaned list text on ', ' dropping empty parts; null gives an empty array."""
    parts = F.array_remove(F.split(c, LIST_SEPARATOR), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def parse_list_literal(c: Column) -> Column:
    """``clean_list_literal`` followed by ``split_list``."""
    return split_list(clean_list_literal(c))
