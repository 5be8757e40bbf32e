"""Parse numbers published as text, where small counts are replaced by suppression markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, when

# Placeholders the publisher uses for values that could identify a patient.
SUPPRESSION_MARKERS = ("-", "*")

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"


def number(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null if it is invalid.

    A cast alone is too permissive: it also accepts ``5d``, ``NaN`` and ``Infinity``.
    """
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``, or return null if it is invalid or overflows."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_withheld(text: Column) -> Column:
    """Check whether the value is a suppression marker. Never returns null."""
    return text.isNotNull() & trim(text).isin(*SUPPRESSION_MARKERS)
