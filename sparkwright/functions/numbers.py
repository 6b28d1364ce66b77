"""Number recognition for plain-text fields.

A field is validated with a regular expression before it is cast, so a malformed value becomes a
rejected line (or a quarantine reason) instead of a failed job or a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkwright.functions.text import trim_control

# Decimal number: optional sign, digits with an optional fraction (or a bare fraction), and an
# optional exponent. ``\z`` anchors at the very end, unlike ``$`` which also matches before a
# final line terminator.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# The same, also accepting the IEEE special values spelled NaN and Infinity.
DECIMAL_OR_SPECIAL_PATTERN = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\z"
# Optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?\d+\z"


def is_decimal(field: Column, allow_special: bool = False) -> Column:
    """True when the field, trimmed of characters at or below U+0020, is a decimal number."""
    pattern = DECIMAL_OR_SPECIAL_PATTERN if allow_special else DECIMAL_PATTERN
    return F.coalesce(trim_control(field).rlike(pattern), F.lit(False))


def to_double(field: Column) -> Column:
    """Cast a field already known to be a decimal number (trimmed) to double."""
    return trim_control(field).try_cast("double")


def is_integer(field: Column) -> Column:
    """True when the field, untrimmed, is an optionally signed decimal integer."""
    return F.coalesce(field.rlike(INTEGER_PATTERN), F.lit(False))
