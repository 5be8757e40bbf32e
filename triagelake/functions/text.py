"""Normalise labels and codes, whose case, spacing and punctuation vary between releases."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_replace,
    trim,
    upper,
)

FOOTER_CODE = "TOTAL"


def is_blank(text: Column | str) -> Column:
    """Check whether the value is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def normalised_label(text: Column | str) -> Column:
    """Lower-case words joined by ``_``: ``Attendances: 25-44 Years`` gives ``attendances_25_44_years``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def has_words(text: Column | str) -> Column:
    """Check whether `normalised_label` would be non-empty, without the cost of computing it."""
    return lower(text).rlike("[a-z0-9]")


def canonical_code(code: Column | str) -> Column:
    """Trim and upper-case an organisation code."""
    return upper(trim(code))


def is_footer_code(code: Column | str) -> Column:
    """Check whether the code marks the subtotal row at the end of a source file. Never returns null."""
    return canonical_code(code).eqNullSafe(FOOTER_CODE)
