"""Strict parsing of unquoted, delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields may be padded with spaces and control characters: everything up to U+0020.
PADDING = "".join(map(chr, range(0x21)))

# Accepted number formats. A plain cast would also accept "1e0", "NaN", ".5" and "3d".
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def literal_pattern(text: Column) -> Column:
    """Escape regex metacharacters so that `text` matches literally."""
    return F.regexp_replace(text, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def trim_field(field: Column) -> Column:
    """Strip leading and trailing padding from a field."""
    return F.btrim(field, F.lit(PADDING))


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as a 64-bit integer; return null if invalid."""
    return _parse(field, INTEGER_PATTERN, "long")


def parse_decimal(field: Column) -> Column:
    """Parse ASCII digits with optional sign, fraction and padding as a double; return null if invalid."""
    return _parse(field, DECIMAL_PATTERN, "double")


def _parse(field: Column, pattern: str, data_type: str) -> Column:
    # The cast already ignores padding, which is much faster than trimming first.
    return F.when(
        field.rlike(rf"\A[\x00-\x20]*{pattern}[\x00-\x20]*\z"),
        field.try_cast(data_type),
    )
