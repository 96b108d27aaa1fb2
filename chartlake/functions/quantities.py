"""Parse and format quantities, which arrive as JSON numbers or free text such as ``<0.5``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def finite_number(text: Column) -> Column:
    """Cast a string to double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def is_json_number(variant: Column) -> Column:
    """Check whether a parsed JSON value is a number. Numeric strings do not count."""
    return F.schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def to_python_notation(number: Column) -> Column:
    """Convert JVM scientific notation to Python's float format, e.g. ``1.0E-5`` to ``1e-05``.

    Quantities are hashed as strings, and existing histories store them in Python's format. Any
    other format would create a new version for an unchanged value.
    """
    exponent = F.substring_index(number, "E", -1).try_cast("int")
    mantissa = F.regexp_replace(number, r"(\.0)?E.*", "")
    fixed_point = F.regexp_replace(
        number.try_cast("decimal(38, 22)").cast("string"), r"(?<!\.)0+$", ""
    )
    return F.when(exponent.between(-4, 15), fixed_point).otherwise(
        F.format_string("%se%+03d", mantissa, exponent)
    )
