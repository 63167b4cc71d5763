"""Parse the strict one-record-per-line CSV dialect used by upstream sources.

Fields are comma-separated. A field that starts with a quote must end with one, and embedded quotes
are escaped by doubling; any other quote or backslash is literal. Whitespace is not trimmed. Spark's
CSV reader repairs invalid quoting and cannot report why a line is malformed, so lines are validated
with these expressions instead.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The field and line patterns expect a comma prepended to the line, so every field follows one.
# Possessive quantifiers prevent long values from overflowing the regex engine's stack.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}|[^,]*+)"
_VALID_LINE_PATTERN = rf'\A(?:,(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+))++\z'


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def _unquote(field: Column) -> Column:
    inner_text = F.substring(field, 2, F.length(field) - 2)
    unquoted = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    prefixed_line = F.concat(F.lit(","), line)
    unquoted_fields = F.transform(
        F.regexp_extract_all(prefixed_line, F.lit(_FIELD_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        prefixed_line.rlike(_VALID_LINE_PATTERN), unquoted_fields
    )


def split_header_fields(header: Column) -> Column:
    """Like ``split_fields``, but strip a leading byte order mark first."""
    return split_fields(F.regexp_replace(header, r"\A\x{FEFF}", ""))


def field_text_or_null(field: Column) -> Column:
    """Return the field's text, or null if it is empty."""
    return F.when(field != "", field)


def field_int(field: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit integer, or return null if invalid."""
    return F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast("int"))


def is_int_or_empty(field: Column) -> Column:
    """Check whether the field is empty or a valid int. Up to nine digits need no range check."""
    return field.rlike(r"\A[0-9]{0,9}\z") | field_int(field).isNotNull()


def comparable_name(name: Column) -> Column:
    """Normalize a column name by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)
