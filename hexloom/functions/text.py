"""String expressions for strict number parsing, first-match replacement, name normalization and CSV parsing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_plain_number(text: Column) -> Column:
    """Check for digits with an optional minus sign and fractional part. Nothing else is allowed, even whitespace."""
    return text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def is_integer(text: Column) -> Column:
    """Check for a plain integer of at most 18 digits, which is guaranteed to fit in 64 bits."""
    return text.rlike(r"\A-?[0-9]{1,18}\z")


def plain_number(text: Column) -> Column:
    """Parse a plain decimal number as a double, returning null for any other string."""
    return F.when(is_plain_number(text), text.try_cast("double"))


def replace_first(text: Column, pattern: str, replacement: str) -> Column:
    """Replace the first match of a regular expression with a literal string."""
    escaped = "".join("\\" + character for character in replacement)
    return F.regexp_replace(text, rf"\A((?s:.*?))(?:{pattern})", "$1" + escaped)


def normalize_name(name: Column) -> Column:
    """Normalize a name to lower-case ASCII letters, digits and spaces for fuzzy matching."""
    cleaned = F.regexp_replace(
        F.regexp_replace(name, r"[^\x00-\x7F]", ""), "[^A-Za-z0-9]", " "
    )
    return F.translate(F.trim(cleaned), string.ascii_uppercase, string.ascii_lowercase)


def csv_fields(record: Column, num_fields: int) -> Column:
    """Parse an RFC 4180 record into fields. Return null unless it is well formed with exactly ``num_fields`` fields.

    An unquoted empty field becomes null and a quoted one becomes an empty string. ``from_csv`` can't be used
    here because it silently repairs stray and unclosed quotes instead of reporting them.
    """
    is_well_formed = record.rlike(
        rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD}){{{num_fields - 1}}}\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD}),")
    )
    return F.when(is_well_formed, F.transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).when(field != "", field)
