"""Mail-client LIKE semantics as a Spark Column expression.

Mail indexes are SQLite databases whose default ``LIKE``:

* matches the whole value, ``%`` being any run of characters and ``_`` exactly
  one character;
* ignores case for the ASCII letters A-Z only (``Inbox`` matches ``%INBOX%``,
  but ``École`` does not match ``école``);
* has no escape character, so a backslash in the pattern is an ordinary
  character;
* never matches NULL.

Spark's ``LIKE`` is case-sensitive and treats backslash as an escape, and
``ILIKE`` folds every Unicode letter.  ``like`` below folds A-Z to a-z on both
sides with ``translate`` (a JVM-side, code-generated expression) and doubles
backslashes so Spark reads them literally.  With a literal pattern Catalyst
still rewrites simple shapes (``abc%``, ``%abc``, ``%abc%``) to
``StartsWith`` / ``EndsWith`` / ``Contains``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The letters folded by the mail index's case-blind LIKE: ASCII only.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(value: str) -> str:
    """Lower-case the ASCII letters of a Python string, leaving the rest."""
    return value.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))


def spark_like_pattern(pattern: str) -> str:
    """Turn a mail-index LIKE pattern into an equivalent Spark LIKE pattern.

    Spark's escape character is the backslash, so a literal backslash is
    written twice; the ASCII letters are folded to lower case.
    """
    return fold_ascii(pattern).replace("\\", "\\\\")


def _fold_column(col: Column) -> Column:
    return F.translate(col, ASCII_UPPER, ASCII_LOWER)


def like(value: Column | str, pattern: str | Column) -> Column:
    """True where ``value`` matches ``pattern`` under mail-index LIKE rules.

    ``pattern`` is normally a Python string (a rule setting).  It may also be
    a Column, for rule tables evaluated in one pass; the same folding and
    backslash doubling is then applied per row.  NULL on either side gives
    NULL, which filters treat as false.
    """
    v = F.col(value) if isinstance(value, str) else value
    if isinstance(pattern, str):
        return _fold_column(v).like(spark_like_pattern(pattern))
    p = F.regexp_replace(_fold_column(pattern), r"\\", r"\\\\")
    return F.like(_fold_column(v), p)


def prepared_pattern(pattern: Column | str) -> Column:
    """A LIKE pattern of a rule table, taken apart once for many tests:
    (shape, text).  Patterns with ``%`` at their ends only need no regular
    expression, which Spark would otherwise build anew for every value."""
    folded = _fold_column(F.col(pattern) if isinstance(pattern, str) else pattern)
    core = F.regexp_replace(folded, "^%+|%+$", "")
    ends = F.concat(
        F.when(F.startswith(folded, F.lit("%")), "%").otherwise(""), F.lit("text"), F.when(F.endswith(folded, F.lit("%")), "%").otherwise("")
    )
    special = F.contains(core, F.lit("%")) | F.contains(core, F.lit("_"))
    return F.struct(
        F.when(special, F.lit("any")).otherwise(ends).alias("shape"),
        F.when(special, F.regexp_replace(folded, r"\\", r"\\\\")).otherwise(core).alias("text"),
    )


def matches_prepared(value: Column | str, pattern: Column) -> Column:
    """``like`` for a pattern taken apart by ``prepared_pattern``."""
    v, shape, text = _fold_column(F.col(value) if isinstance(value, str) else value), pattern["shape"], pattern["text"]
    return (
        F.when(shape == "%text%", F.contains(v, text))
        .when(shape == "%text", F.endswith(v, text))
        .when(shape == "text%", F.startswith(v, text))
        .when(shape == "text", v == text)
        .otherwise(F.like(v, text))
    )
