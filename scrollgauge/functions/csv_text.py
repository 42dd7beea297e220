"""Column expressions for splitting CSV lines, parsing fields and inferring types.

Fields are comma-delimited and optionally double-quoted, with a backslash escaping a quote inside a
quoted field. All CSV jobs share these expressions so that splitting and type validation are
consistent. Unlike Spark's parser, they have no limit on the number of fields. They are also
stricter than Spark's casts, which would read '5d' as 5.0 and '2025' as a date.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

_INTEGER_PATTERN = r"[+-]?\d++"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": rf"{_DECIMAL_PATTERN}|[+-]?Inf(?:inity)?",
    "date": r"\d{4}-\d\d-\d\d",
    "boolean": r"(?i:true|false)",
}

# Candidate types for schema inference, in order of precedence.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean", "string")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPENING_QUOTE = r'(?<![^,])"'
_INSIDE_QUOTES = r'(?:[^"\\]++|\\.?|"")*+'
_QUOTED_FIELD = rf'(?s){_OPENING_QUOTE}{_INSIDE_QUOTES}"'
_FIELD_AFTER_COMMA = rf'(?s),((?:"{_INSIDE_QUOTES})?+[^,]*+)'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_field(text: Column, data_type: str) -> Column:
    """Parse a field as one of :data:`INFERRED_TYPES`, returning null if it is invalid."""
    if data_type == "string":
        return text
    if data_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"CSV fields cannot be read as {data_type}; use one of {INFERRED_TYPES}"
        )
    return when(
        _is_full_match(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type)
    )


def infer_field_type(text: Column) -> Column:
    """Return the first type in :data:`INFERRED_TYPES` that matches a non-null field.

    'Infinity' is valid in a column declared as double, but is not inferred as a double.
    """
    # Failed casts are slow, so cast integers only once, to the wider type.
    bigint_value = text.try_cast("bigint")
    numeric_type = (
        when(bigint_value.between(-(2**31), 2**31 - 1), "int")
        .when(bigint_value.isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        when(~_is_full_match(text, "|".join(_TYPE_PATTERNS.values())), "string")
        .when(_is_full_match(text, _INTEGER_PATTERN), numeric_type)
        .when(_is_full_match(text, _DECIMAL_PATTERN), "double")
        .when(parse_field(text, "date").isNotNull(), "date")
        .when(parse_field(text, "boolean").isNotNull(), "boolean")
        .otherwise("string")
    )


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces, tabs and other control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. An unclosed quote consumes the rest of the line."""

    def unquote(field: Column) -> Column:
        unescaped = regexp_replace(field, r'\\(["\\])|\A"|"\z', "$1")
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def get_field(fields: Column | str, index: Column | int) -> Column:
    """Get a field from :func:`split_fields` by zero-based index, or null if empty or missing."""
    field = get(fields, index)
    return when(field != "", field)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line has a quoted field with no closing quote."""
    return line.contains('"') & regexp_replace(line, _QUOTED_FIELD, "x").rlike(
        _OPENING_QUOTE
    )
