"""Text helpers for addresses and folder URLs, all built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


# Unicode white space, as trimmed from folder and address text.
WHITE_SPACE = r"\p{IsWhite_Space}"


def normal_address(address: Column | str) -> Column:
    """Address with surrounding white space removed and Unicode lower case.

    Two raw addresses with the same normal form reach the same mailbox but
    are different values for an exact-match rule.
    """
    return F.lower(F.regexp_replace(_c(address), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", ""))


def address_domain(address: Column | str) -> Column:
    """Domain of an address: the text after the last ``@``, trimmed and
    lower-cased; NULL when there is no ``@`` or the address is NULL."""
    a = _c(address)
    tail = F.substring_index(a, "@", -1)
    return F.when(F.instr(a, "@") > 0, normal_address(tail))


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes of a folder URL path as UTF-8.

    Uses Spark's ``url_decode`` after protecting ``+`` (which is a literal
    plus in a URL path, not a space).  ``try_url_decode`` returns NULL for a
    malformed escape instead of failing the job; such values are then kept
    as they are.
    """
    t = _c(text)
    protected = F.replace(t, F.lit("+"), F.lit("%2B"))
    decoded = F.try_url_decode(protected)
    return F.coalesce(decoded, t)
