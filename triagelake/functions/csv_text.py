"""Parse CSV text stored in a column, where each file may have a different schema.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting, so lines are split here.
Possessive quantifiers keep regex matching linear and avoid stack overflows on very long lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

_UNCLOSED_CELL_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_UNCLOSED_CELL_PATTERN}"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_UNCLOSED_LINE_PATTERN = (
    rf'\A(?:(?:{_UNCLOSED_CELL_PATTERN}"|(?!"))[^,]*+,)*+{_UNCLOSED_CELL_PATTERN}\z'
)


def lines(content: Column | str) -> Column:
    """Split file content into lines on LF or CRLF. A single-character delimiter avoids regex matching."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def header_line(content: Column | str) -> Column:
    """Return the first line of a file without its byte-order mark or line ending."""
    return regexp_replace(substring_index(content, "\n", 1), r"\A\uFEFF|\r\z", "")


def cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if it is empty or has malformed quoting."""
    quoted_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_VALID_LINE_PATTERN), transform(quoted_cells, _unquote))
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the record continues on the next line. A mid-cell quote, as in ``5" nail``, is literal."""
    return line.rlike(_UNCLOSED_LINE_PATTERN)


def _unquote(cell: Column) -> Column:
    inner_text = substring(cell, 2, length(cell) - 2)
    return when(
        cell.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(cell)
