"""Lenient casts for raw strings: unparseable values become null instead of raising an error.

The results are the same with ANSI mode on or off. Strings are validated with a regex first because
a failing ``try_cast`` throws and catches an exception per value, and raw columns often consist
mostly of missing-value markers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

_DECIMAL_PATTERN = r"^\s*[+-]?\d+(\.\d*)?\s*\z"
_FRACTION_ONLY_PATTERN = r"^\s*[+-]?\.\d+\s*\z"
_FLOAT_PATTERN = r"(?i)^\s*[+-]?((\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*\z"

INTEGER_TYPES = (
    "byte",
    "tinyint",
    "short",
    "smallint",
    "int",
    "integer",
    "long",
    "bigint",
)
_FLOAT_TYPES = ("float", "real", "double")


def to_integer(text: Column, target: str = "int") -> Column:
    """Parse a string as an integer, truncating toward zero.

    Padding, a sign and leading zeros are accepted. Exponents and overflows return null.
    """
    integer_part = F.substring_index(text, ".", 1).try_cast(target)
    return F.when(text.rlike(_DECIMAL_PATTERN), integer_part).when(
        text.rlike(_FRACTION_ONLY_PATTERN), F.lit(0).cast(target)
    )


def strict_integer(text: Column) -> Column:
    """Parse up to nine digits as an integer. Nulls pass through; other strings raise an error."""
    parse_error = F.raise_error(F.concat(F.lit("not an integer: "), text))
    return F.when(
        text.isNull() | text.rlike(r"^[0-9]{1,9}\z"), text.cast("int")
    ).otherwise(parse_error)


def to_real(text: Column, target: str = "double") -> Column:
    """Parse a string as a floating-point number; ``'NaN'`` is parsed as NaN."""
    return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast(target))


def has_fraction(text: Column) -> Column:
    """Check whether a numeric string has a non-zero digit after its decimal point."""
    return text.rlike(r"\.0*[1-9]")


def lenient_cast(value: Column, source_type: DataType, target: str) -> Column:
    """Cast a value from ``source_type`` to any Spark type, returning null if the cast fails."""
    if isinstance(source_type, StringType):
        type_name = target.strip().lower()
        if type_name in INTEGER_TYPES:
            return to_integer(value, type_name)
        if type_name in _FLOAT_TYPES:
            return to_real(value, type_name)
    return value.try_cast(target)


def epoch_seconds(value: Column, source_type: DataType) -> Column:
    """Convert a date or timestamp to Unix epoch seconds, treating timezone-naive values as UTC."""
    if source_type.typeName() == "timestamp":
        return value.cast("double")
    elapsed = value.cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return elapsed.cast("decimal(20, 6)").cast("double")
