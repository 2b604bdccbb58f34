"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disable two non-standard extensions that Spark's JSON reader allows by default.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON object. Never returns null."""
    # Bind the result to a lambda variable so repeated references do not reparse the text.
    return F.exists(
        F.array(parse_with_sentinel(text)),
        lambda parsed: is_single_object(text, parsed),
    )


def parse_with_sentinel(text: Column, *field_ddls: str) -> Column:
    """Parse an object's fields, given as "name type" DDL, for validation by ``is_single_object``.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array between
    two sentinels. Both are parsed in position only if the text is complete and has no trailing
    content. The sentinel is a hash of the text, so the text cannot contain it. The corrupt record
    field ``misfit`` is null unless the text is malformed or a field has a type mismatch.
    """
    sentinel = F.concat(F.lit('{"fence":"'), _sentinel(text), F.lit('"}'))
    comma = F.lit(",")
    wrapped = F.concat(
        F.lit('{"values":['), sentinel, comma, text, comma, sentinel, F.lit("]}")
    )
    schema = f"values array<struct<{', '.join([*field_ddls, 'fence string'])}>>, misfit string"
    return F.from_json(
        wrapped, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    )


def unwrap_parsed(parsed: Column) -> Column:
    """Extract the struct of parsed fields from a ``parse_with_sentinel`` result."""
    return F.get(parsed["values"], 1)


def is_single_object(text: Column, parsed: Column) -> Column:
    """Check that ``parse_with_sentinel`` read exactly one object without errors. Never returns null."""
    sentinels = parsed["values"]["fence"]
    sentinels_match = (F.get(sentinels, 0) == _sentinel(text)) & (
        F.get(sentinels, 2) == F.get(sentinels, 0)
    )
    is_single_value = (
        parsed["misfit"].isNull() & (F.array_size(sentinels) == 3) & sentinels_match
    )
    return F.coalesce(text.rlike(r"\A\s*+\{") & is_single_value, F.lit(False))


def json_number(value: Column) -> Column:
    """Cast a numeric variant to double. Other values, including strings like "1.5", become null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def json_count(value: Column) -> Column:
    """Cast a variant to int if it is a JSON integer or a string of digits, otherwise return null."""
    variant_type = F.schema_of_variant(value)
    is_digit_string = (variant_type == "STRING") & value.try_cast("string").rlike(
        r"\A[0-9]++\z"
    )
    return F.when((variant_type == "BIGINT") | is_digit_string, value.try_cast("int"))


def is_json_text_or_null(value: Column) -> Column:
    """Check whether a variant is a JSON string, a JSON null or a SQL null."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def _sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")
