"""Column expressions for the byte encodings of a wide-column store.

Stored keys and cells are UTF-8 text, 4-byte big-endian integers or 8-byte
big-endian IEEE 754 doubles. Spark has no built-in for the bit pattern of a
double, so both directions are written as plain arithmetic over the 64-bit
pattern: everything stays inside whole-stage code generation and no Python
worker is involved. ``pow(2, k)`` is exact for integer ``k`` and every
product below has an exactly representable result, so the round trip is
bit-exact (NaN is written in its canonical form).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = (1 << 52) - 1
_IMPLICIT_ONE = 1 << 52
_LONG_MIN = -(1 << 63)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_from_bytes(value) -> Column:
    """Signed 64-bit integer whose big-endian bytes are ``value`` (up to 8 bytes)."""
    return F.conv(F.hex(_col(value)), 16, -10).cast("bigint")


def int_from_bytes(value) -> Column:
    """Signed 32-bit integer from exactly 4 big-endian bytes, else null."""
    v = _col(value)
    unsigned = F.conv(F.hex(v), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned)
    return F.when(F.octet_length(v) == 4, signed.cast("int"))


def double_from_bytes(value) -> Column:
    """IEEE 754 double from exactly 8 big-endian bytes; any other width gives null."""
    v = _col(value)
    bits = long_from_bytes(v)
    exponent = F.shiftright(bits, 52).bitwiseAND(0x7FF)
    mantissa = bits.bitwiseAND(_MANTISSA_MASK)
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    normal = sign * (mantissa + F.lit(_IMPLICIT_ONE)).cast("double") * F.pow(F.lit(2.0), (exponent - 1075).cast("double"))
    subnormal = sign * mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-1074.0))
    special = F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan")))
    return (
        F.when(F.octet_length(v) != 8, F.lit(None).cast("double"))
        .when(exponent == 2047, special)
        .when(exponent == 0, subnormal)
        .otherwise(normal)
    )


def double_bits(value) -> Column:
    """The 64-bit IEEE 754 pattern of a double, as a signed long (NaN canonical)."""
    x = _col(value).cast("double")
    a = F.abs(x)
    negative = F.when(x == 0, x.cast("string").startswith("-")).otherwise(x < 0)
    guess = F.floor(F.log2(a)).cast("int")
    exp = (
        F.when(F.pow(F.lit(2.0), guess.cast("double")) > a, guess - 1)
        .when(F.pow(F.lit(2.0), (guess + 1).cast("double")) <= a, guess + 1)
        .otherwise(guess)
    )
    normal_mantissa = ((a / F.pow(F.lit(2.0), exp.cast("double"))) * F.lit(float(_IMPLICIT_ONE)) - F.lit(float(_IMPLICIT_ONE))).cast("bigint")
    subnormal_mantissa = (a * F.pow(F.lit(2.0), F.lit(1022.0)) * F.lit(float(_IMPLICIT_ONE))).cast("bigint")
    is_zero = a == 0
    is_inf = a == F.lit(float("inf"))
    is_sub = (~is_zero) & (exp < -1022)
    biased = (
        F.when(is_zero, F.lit(0)).when(is_inf, F.lit(2047)).when(is_sub, F.lit(0)).otherwise(exp + 1023)
    ).cast("bigint")
    mantissa = (
        F.when(is_zero | is_inf, F.lit(0).cast("bigint")).when(is_sub, subnormal_mantissa).otherwise(normal_mantissa)
    )
    magnitude = F.shiftleft(biased, 52).bitwiseOR(mantissa)
    signed = F.when(negative, magnitude.bitwiseOR(F.lit(_LONG_MIN))).otherwise(magnitude)
    canonical_nan = F.lit(0x7FF8000000000000)
    return F.when(x.isNull(), F.lit(None).cast("bigint")).when(F.isnan(x), canonical_nan).otherwise(signed)


def long_to_hex(bits) -> Column:
    """Lower-case 16-digit hex of a signed long's two's-complement bytes."""
    return F.lower(F.lpad(F.hex(_col(bits)), 16, "0"))


def double_to_hex(value) -> Column:
    """Lower-case hex of the 8 big-endian bytes of a double."""
    return long_to_hex(double_bits(value))


def double_to_bytes(value) -> Column:
    """The 8 big-endian bytes of a double."""
    return F.unhex(double_to_hex(value))


def text_to_bytes(value) -> Column:
    return F.encode(_col(value), "UTF-8")


def hex_lower(value) -> Column:
    """Lower-case hex of a binary value ('' for empty bytes)."""
    return F.lower(F.hex(_col(value)))
