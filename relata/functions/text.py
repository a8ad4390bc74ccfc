"""Keys for comparing text the way the site's rules compare it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relata.functions.dates import strip_space


def casefold_key(text: Column, collation: str | None = None) -> Column:
    """Text for comparison ignoring case; white space counts.

    By default the text is lower-cased, so keys compare and sort by code
    points.  A Spark collation name instead (``UTF8_LCASE``, or
    ``UNICODE_CI_AI`` to ignore accents too) compares under that collation.
    """
    return F.lower(text) if collation is None else F.collate(text, collation)


def plain_text(key: Column, collation: str | None = None) -> Column:
    """A key as ordinary (binary-compared) text again."""
    return key if collation is None else F.collate(key, "UTF8_BINARY")


def email_key(email: Column, collation: str | None = None) -> Column:
    """An address trimmed of surrounding white space, compared ignoring case."""
    return casefold_key(strip_space(email), collation)


def prefix_key(name: Column, length: int = 10, collation: str | None = None) -> Column:
    """The first ``length`` characters, trailing spaces removed, compared ignoring case.

    Leading spaces count.  This is the key of a ``UNIQUE (name(10))`` index
    under a case-insensitive collation that ignores trailing padding.
    """
    return casefold_key(F.rtrim(F.substring(name, 1, length)), collation)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value; repeated keys are allowed.

    The parser stops after the first value it reads.  Inside a list and
    inside an object, whatever follows that value breaks one or the other.
    """
    inside = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))]
    return F.get_json_object(inside[0], "$").isNotNull() & F.get_json_object(inside[1], "$").isNotNull()
