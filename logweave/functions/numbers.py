"""Number parsing and fixed-width binary encodings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed only by ASCII digits, anchored at both ends of the text.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def is_signed_digits(text: Column) -> Column:
    """True when ``text`` is an optional ``+``/``-`` followed only by ASCII digits."""
    return text.rlike(SIGNED_DIGITS)


def parse_long(text: Column) -> Column:
    """``Long.parseLong`` semantics: null unless the whole text is a signed 64-bit integer.

    Spark's cast trims whitespace that Java rejects, so the text is guarded by
    :data:`SIGNED_DIGITS` first; ``try_cast`` then returns null on overflow.
    """
    return F.when(is_signed_digits(text), text.try_cast("long"))


def long_to_bytes(n: Column) -> Column:
    """8 bytes, two's complement, most significant byte first."""
    return F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Inverse of :func:`long_to_bytes` for 8-byte values."""
    return F.conv(F.hex(b), 16, -10).cast("long")


def utf8_bytes(text: Column) -> Column:
    """UTF-8 encoding of a string (null stays null, empty gives zero bytes)."""
    return text.cast("binary")


def utf8_text(b: Column) -> Column:
    """UTF-8 decoding of bytes."""
    return b.cast("string")


def with_schema_header(payload: Column, schema_id: int) -> Column:
    """Prefix a serialized value with the 5-byte registry header: magic byte 0, then a 4-byte schema id."""
    header = F.unhex(F.lit("00" + format(schema_id & 0xFFFFFFFF, "08x")))
    return F.concat(header, payload)


def header_schema_id(value: Column) -> Column:
    """The schema id of a value with a registry header (null when the magic byte is not 0)."""
    return F.when(F.substring(value, 1, 1) == F.unhex(F.lit("00")),
                  F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))


def strip_schema_header(value: Column) -> Column:
    """The payload after the 5-byte registry header."""
    return F.substring(value, 6, 2147483647)
