"""Null-safe text cleaning as Column expressions (usable on streams too)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character (the Unicode White_Space property): ASCII
# space and controls \t \n \x0B \f \r, NEL, no-break space, ogham space mark,
# the en/em space block, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
      r"\x{202F}\x{205F}\x{3000}]")

# The same characters as a plain string, for Spark's native character-set trim.
WS_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
            "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

CONTROL = r"\p{Cc}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.trim(_col(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when the text is null or holds only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


def has_edge_ws(c) -> Column:
    """True when the text differs from itself with edge white space removed."""
    c = _col(c)
    return F.coalesce(trim_ws(c) != c, F.lit(False))


def normalize_text(c) -> Column:
    """Trim, turn empty into null, then strip control characters.

    Stripping comes last, so a value made only of control characters becomes
    the empty string rather than null.
    """
    trimmed = trim_ws(c)
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(
        F.regexp_replace(trimmed, CONTROL, ""))
