"""Convert arbitrary header text into short, unique column names.

A name is the header's ASCII words in lower case, joined by ``_``. A header with no such words becomes
``col_<position>``. Names too long for common SQL engines are truncated and suffixed with a hash of the
full name. Duplicates get the first available suffix: ``_1``, ``_2`` and so on.

There are two implementations: `standardize_names` for DataFrame column names, and `standardize_name` with
`deduplicate_name_array` for headers stored as column values.
"""

import hashlib
import re
from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# Maximum name length, and the prefix and MD5 digest lengths used when truncating longer names.
MAX_NAME_LENGTH = 100
TRUNCATED_NAME_LENGTH = 90
DIGEST_LENGTH = 6


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark accepts spaces, dots and other special characters."""
    return "`" + name.replace("`", "``") + "`"


def standardize_names(headers: Iterable[str]) -> list[str]:
    """Return a unique, standardised column name for each header, preserving order."""
    return deduplicate_names(
        _truncate_name(header, position)
        for position, header in enumerate(headers, start=1)
    )


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by appending the first available numeric suffix to each duplicate."""
    seen: dict[str, None] = {}
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        seen[next(candidate for candidate in candidates if candidate not in seen)] = (
            None
        )
    return list(seen)


def _truncate_name(header: str, position: int) -> str:
    name = "_".join(re.findall("[A-Za-z0-9]+", header)).lower() or f"col_{position}"
    if len(name) <= MAX_NAME_LENGTH:
        return name
    digest = hashlib.md5(name.encode(), usedforsecurity=False).hexdigest()
    return f"{name[:TRUNCATED_NAME_LENGTH]}_{digest[:DIGEST_LENGTH]}"


def standardize_name(header: Column, position: Column) -> Column:
    """Convert a single header to a standardised column name, without resolving collisions."""
    name = lower(array_join(regexp_extract_all(header, lit("[A-Za-z0-9]+"), 0), "_"))
    truncated = concat_ws(
        "_", name.substr(1, TRUNCATED_NAME_LENGTH), md5(name).substr(1, DIGEST_LENGTH)
    )
    return (
        when(length(name).between(1, MAX_NAME_LENGTH), name)
        .when(name == "", concat(lit("col_"), position.cast("string")))
        .otherwise(truncated)
    )


def deduplicate_name_array(names: Column) -> Column:
    """Apply the `deduplicate_names` logic to an array column."""

    def append_unique_name(seen: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), size(seen))
        candidates = transform(
            suffixes, lambda suffix: concat_ws("_", name, suffix.cast("string"))
        )
        unique_name = when(
            array_contains(seen, name), array_except(candidates, seen)[0]
        ).otherwise(name)
        return array_append(seen, unique_name)

    return aggregate(names, array().cast("array<string>"), append_unique_name)
