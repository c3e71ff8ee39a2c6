"""Text column expressions shared by the parsing jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as a Java number parser accepts it, plus NaN and Infinity.
DECIMAL_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"
# A base-10 integer: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


_CONTROL_CHARS = "".join(chr(c) for c in range(0x21)) + "\x7f"
_ASCII_SPACE_CHARS = " \t\n\x0b\f\r"


def strip_control(value) -> Column:
    """Remove leading and trailing ASCII white space and control characters (0x00-0x20, DEL)."""
    return F.trim(_col(value), F.lit(_CONTROL_CHARS))


def strip_ascii_space(value) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(value), F.lit(_ASCII_SPACE_CHARS))


def field(parts, index: int) -> Column:
    """Zero-based element of a split array, null when the array is too short."""
    return F.get(_col(parts), index)


def parse_decimal(text) -> Column:
    """Double from decimal text (NaN and Infinity allowed), null when the text is not a decimal."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_long(text) -> Column:
    """64-bit integer from base-10 digits with an optional sign, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def java_split_tokens(text) -> Column:
    """Tokens of ``text.split(" ")`` as the JVM's String.split gives them.

    An empty string gives one empty token, a string of only spaces gives
    none, and otherwise trailing empty tokens are dropped, so the text is
    right-trimmed of spaces and then split on every single space (leading
    and doubled spaces give empty tokens). Null gives null.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a glob: '*' any run, '?' one character, '[...]' a set."""
    out = ["(?s)^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:end]
                negate = body.startswith("^") or body.startswith("!")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = end
        elif ch == "\\" and i + 1 < len(pattern):
            i += 1
            out.append(re.escape(pattern[i]))
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("(?!.)")
    return "".join(out)
