"""Strict CSV parsing for string columns.

Spark's ``from_csv`` tolerates stray quotes, and its casts accept whitespace, exponents and partial
dates. These indicate a malformed export, so the expressions in this module reject them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use possessive quantifiers to avoid backtracking and stack overflows on long fields.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED}"|[^",]*+)'

# Required text format for each data type.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

_DAY_OF_ANY_YEAR = (
    r"(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_LEAP_YEAR = r"(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|2000)"
_DAY = rf"(?:(?!0000)[0-9]{{4}}-{_DAY_OF_ANY_YEAR}|{_LEAP_YEAR}-02-29)"

# Conservative patterns that guarantee a value is in range but exclude some valid values.
_STRICT_TYPE_PATTERNS = {
    "int": r"-?1?[0-9]{1,9}",
    "bigint": r"-?[1-8]?[0-9]{1,18}",
    "double": _TYPE_PATTERNS["double"],
    "timestamp_ntz": rf"{_DAY} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def is_well_quoted(
    line: Column, *, starts_open: bool = False, ends_open: bool = False
) -> Column:
    """Check a line's quoting, given whether it starts or ends inside a quoted field."""
    pattern = (
        rf'(?:{_FIELD},)*+"{_QUOTED}' if ends_open else rf"{_FIELD}(?:,{_FIELD})*+"
    )
    if starts_open:
        pattern = (
            rf'{_QUOTED}(?:",{pattern})?'
            if ends_open
            else rf'{_QUOTED}"(?:,{pattern})?'
        )
    return line.rlike(rf"\A{pattern}\z")


def matches_header(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether a line is the header for ``column_names``, with full or minimal quoting."""
    quoted = {name: '"' + name.replace('"', '""') + '"' for name in column_names}
    minimally_quoted = [
        quoted[name] if "," in name or '"' in name else name for name in column_names
    ]
    return line.isin(
        ",".join(minimally_quoted), ",".join(quoted[name] for name in column_names)
    )


def matches_record_types(line: Column, type_names: Sequence[str | None]) -> Column:
    """Check that a line has one field per type, each either empty or valid for that type.

    A type of None matches only empty fields. The check is cheap because it avoids splitting and
    casting, but it has some false negatives, such as integers near the limits of their type.
    """

    def field_pattern(type_name: str | None) -> str:
        if type_name is None:
            return '(?:"")?'
        if type_name == "string":
            return _FIELD
        value_pattern = _STRICT_TYPE_PATTERNS[type_name]
        return f'(?:{value_pattern}|"{value_pattern}"|"")?'

    return line.rlike(
        r"\A" + ",".join(f"(?>{field_pattern(name)})" for name in type_names) + r"\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if its quoting is invalid."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_quoted(line), F.transform(raw_fields, _unquote)
    )


def try_cast_field(field: Column, type_name: str) -> Column:
    """Cast a field to the given type, or return null if it is empty or invalid."""
    if type_name == "string":
        return F.when(field != "", field)
    return F.when(_matches_type_pattern(field, type_name), field.try_cast(type_name))


def narrowest_type(field: Column) -> Column:
    """Infer a non-empty field's type, trying 'int', 'bigint', 'double', 'timestamp', then 'string'."""
    long_value = try_cast_field(field, "bigint")
    return (
        F.when(long_value.between(-(2**31), 2**31 - 1), "int")
        .when(long_value.isNotNull(), "bigint")
        .when(_matches_type_pattern(field, "double"), "double")
        .when(try_cast_field(field, "timestamp_ntz").isNotNull(), "timestamp")
        .when(field != "", "string")
    )


def _matches_type_pattern(field: Column, type_name: str) -> Column:
    return field.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z")


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
