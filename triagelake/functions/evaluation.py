"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of recomputing it.

    Spark inlines a column's expression into every filter that references it, which multiplies the scan cost
    of regex matching or parsing. Generator expressions are not inlined.
    """
    return explode(array(expr))
