"""Infer the narrowest type for a string column. A single suppression marker or malformed date forces ``string``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, trim, when

from triagelake.functions.dates import readable_date
from triagelake.functions.numbers import integer, number

_NUMERIC_TYPES = ("int", "bigint", "double")
_CELL_TYPES = (*_NUMERIC_TYPES, "date", "string")


def cell_type(text: Column | str) -> Column:
    """Return the index of the first type in ``_CELL_TYPES`` that fits the trimmed cell, or null if it is empty.

    Values that start with a letter short-circuit to ``string``, skipping the regex checks for the other types.
    """
    cell = trim(text)
    return (
        when(cell.isNull() | (cell == ""), None)
        .when(cell >= "A", _CELL_TYPES.index("string"))
        .when(integer(cell, "int").isNotNull(), _CELL_TYPES.index("int"))
        .when(integer(cell, "bigint").isNotNull(), _CELL_TYPES.index("bigint"))
        .when(number(cell).isNotNull(), _CELL_TYPES.index("double"))
        .when(readable_date(cell).cast("string") == cell, _CELL_TYPES.index("date"))
        .otherwise(_CELL_TYPES.index("string"))
    )


def column_type(cell_types: Column | str) -> Column:
    """Aggregate `cell_type` results into the name of their narrowest common type, defaulting to ``string``."""
    narrowest = F.min(cell_types)
    widest = F.max(cell_types)
    is_compatible = (widest < len(_NUMERIC_TYPES)) | (narrowest == widest)
    return when(is_compatible, get(lit(list(_CELL_TYPES)), widest)).otherwise("string")
