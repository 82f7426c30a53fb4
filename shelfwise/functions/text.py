"""Text expressions: comma shapes, lengths, blanks, quotes and list lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise import model


def type_guess(value: Column) -> Column:
    """Comma shape of a value; first match wins and matching is case-sensitive.

    `ios, android` is has-comma-space-and (no word boundary) while
    `a, And b` is has-comma-space.  NULL falls through to no-comma.
    """
    return (
        F.when(value.contains(", and"), F.lit(model.HAS_COMMA_SPACE_AND))
        .when(value.contains(", "), F.lit(model.HAS_COMMA_SPACE))
        .when(value.contains(","), F.lit(model.HAS_COMMA))
        .otherwise(F.lit(model.NO_COMMA))
    )


def value_len(value: Column) -> Column:
    """Number of characters (code points), as a long."""
    return F.length(value).cast("long")


def is_blank(value: Column) -> Column:
    """NULL, empty, or only U+0020 spaces; tabs and no-break spaces are not blank."""
    return value.isNull() | (F.trim(value) == F.lit(""))


def quote_count(value: Column) -> Column:
    """Number of double-quote characters; NULL counts as none."""
    s = F.coalesce(value, F.lit(""))
    return (F.length(s) - F.length(F.replace(s, F.lit('"'), F.lit("")))).cast("long")


def list_length(value: Column) -> Column:
    """Pieces of a value split at every comma; empty pieces count, quotes do not."""
    return F.size(F.split(value, ",", -1)).cast("long")


def json_quote(value: Column) -> Column:
    """A string as a JSON string literal (quoted and escaped); NULL stays NULL."""
    packed = F.to_json(F.array(value))
    return F.when(value.isNotNull(), packed.substr(F.lit(2), F.length(packed) - 2))
