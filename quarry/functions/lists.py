"""Column functions for the comma-separated and JSON lists the catalog and ledger store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a list item: Unicode white space and
# the ASCII information separators (the characters Python's str.strip removes).
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_EDGES = f"^{_SPACE}+|{_SPACE}+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines, other Unicode spaces)."""
    return F.regexp_replace(c, _EDGES, "")


def parse_name_list(text: Column) -> Column:
    """Split on commas, strip every item, drop the empty ones; NULL or '' gives []."""
    items = F.transform(F.split(F.coalesce(text, F.lit("")), ","), strip_space)
    return F.filter(items, lambda x: x != F.lit(""))


def parse_id_list(text: Column) -> Column:
    """:func:`parse_name_list` read as base-10 64-bit integers.

    A token that is not an integer fails the job (``raise_error``) instead of
    being skipped, whatever the session's ANSI setting.
    """

    def to_id(token: Column) -> Column:
        valid = token.rlike(r"^[+-]?[0-9]+$")
        parsed = F.when(valid, token.try_cast("long"))
        return F.coalesce(parsed, F.raise_error(F.concat(F.lit("not a script id: "), token))).cast("long")

    return F.transform(parse_name_list(text), to_id)


def distinct_sorted(items: Column) -> Column:
    return F.array_sort(F.array_distinct(items))


def decode_json_names(text: Column) -> Column:
    """A JSON array of strings as ``array<string>``; NULL text gives [].

    Other text is an error: taken for an empty list, a damaged ledger entry
    would report all its files as new again.
    """
    names = F.from_json(text, "array<string>")
    damaged = F.raise_error(F.concat(F.lit("not a JSON list of names: "), text)).cast("array<string>")
    return F.when(text.isNull(), F.array().cast("array<string>")).when(names.isNull(), damaged).otherwise(names)


def encode_json_names(items: Column) -> Column:
    """The inverse of :func:`decode_json_names`: a JSON array text."""
    return F.to_json(items)
