"""String helpers, including parsers for entire CSV files stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

# Matches a comma and the next field: either quoted (inner quotes doubled) or up to the next comma.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def non_empty_lines(text: Column) -> Column:
    """Split file contents on LF or CRLF, dropping the byte-order mark and empty lines."""
    return array_remove(split(regexp_replace(text, r"\A\x{FEFF}", ""), r"\r?\n"), "")


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Unlike ``from_csv``, needs no field count."""
    return regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from ``split_csv_fields``."""
    is_quoted = (length(field) > 1) & field.startswith('"') & field.endswith('"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def backticked(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
