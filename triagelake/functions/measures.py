"""The four-hour standard and the measures derived from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Fraction of patients seen within four hours: the national target and the lower bound of the amber band.
FOUR_HOUR_TARGET = 0.95
RED_THRESHOLD = 0.70


def total(count: Column | str) -> Column:
    """Sum counts, treating nulls as 0 and returning 0 for empty input."""
    return coalesce(F.sum(count), lit(0))


def share_within_4h(attendances: Column, over_4h: Column) -> Column:
    """Return the fraction of attendances that met the four-hour standard, or null if there were no attendances."""
    return try_divide(attendances - over_4h, attendances)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def gap_to_target(share: Column, target: float = FOUR_HOUR_TARGET) -> Column:
    """Return the shortfall against ``target``, which is negative when ``share`` exceeds it."""
    return lit(target) - share


def rag_band(share: Column) -> Column:
    """Classify a share as ``Green``, ``Amber`` or ``Red``. Null input returns null."""
    return (
        when(share >= FOUR_HOUR_TARGET, "Green")
        .when(share >= RED_THRESHOLD, "Amber")
        .when(share.isNotNull(), "Red")
    )
