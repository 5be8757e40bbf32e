"""Approximate distinct counts in bounded memory.

A theta sketch retains the smallest hashes of its input. The count is exact until the sketch reaches capacity
and within about one percent after that. It is unaffected by duplicates or row order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

LOG2_SKETCH_SIZE = 14


def distinct_sketch(value: Column | str) -> Column:
    """Build a theta sketch of the non-null values. They are hashed first because the sketch ignores empty strings."""
    return theta_sketch_agg(when(isnotnull(value), xxhash64(value)), LOG2_SKETCH_SIZE)


def estimate_distinct_count(value: Column | str) -> Column:
    """Estimate the number of distinct non-null values."""
    return theta_sketch_estimate(distinct_sketch(value))


def estimate_union_count(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in the union of the sketches."""
    return theta_sketch_estimate(theta_union_agg(sketch, LOG2_SKETCH_SIZE))
