"""Column expressions on record keys and payloads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a missing side of a joined value.
MISSING = "null"
# Separator between the view text and the click text of a joined value.
SEPARATOR = ", "

Joiner = Callable[[Column, Column], Column]
KeyMapper = Callable[[Column, Column], Column]


def format_pair(view: Column, click: Column) -> Column:
    """``'<view>, <click>'`` with a missing side written as the text ``null``.

    ``concat`` alone would return NULL for a missing side and ``concat_ws``
    would drop it, so both sides are coalesced first. Texts are not trimmed,
    case-folded or normalized.
    """
    return F.concat(F.coalesce(view, F.lit(MISSING)), F.lit(SEPARATOR), F.coalesce(click, F.lit(MISSING)))


def arrow_joiner(view: Column, click: Column) -> Column:
    """Example of a user joiner: ``'<view> -> <click>'`` with a missing side as empty text."""
    return F.concat(F.coalesce(view, F.lit("")), F.lit(" -> "), F.coalesce(click, F.lit("")))


def looks_padded(value: Column) -> Column:
    """The project's test for an unmatched joined row: the text contains ``null``.

    Case-sensitive and anywhere in the text, so payloads such as
    ``annulled`` also match while ``NULL`` does not.
    """
    return F.coalesce(value.contains(MISSING), F.lit(False))


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing characters with the Unicode White_Space property."""
    return F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")


# The normal form of ``key`` in DuckDB SQL.
NORMAL_KEY_SQL = r"lower(regexp_replace(key, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'))"


def normal_key(key: Column) -> Column:
    """Key normal form: surrounding Unicode white space removed, then lower-cased.

    No other normalization: keys in different Unicode composition forms stay
    different.
    """
    return F.lower(strip_unicode_space(key))


def identity_key(key: Column, value: Column) -> Column:
    """Key mapper that looks a stream record up under its own key."""
    return key


def normalizing_key(key: Column, value: Column) -> Column:
    """Key mapper that looks a stream record up under its trimmed, lower-cased key."""
    return normal_key(key)
