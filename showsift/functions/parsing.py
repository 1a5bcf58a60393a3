"""Strict CSV parsing expressions. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'


def split_csv_record(record: Column, width: int) -> Column:
    """Split a CSV record into fields, preserving quotes. Return null unless it has exactly ``width`` valid fields."""
    is_well_formed = record.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{width - 1}}}\z"
    )
    return F.when(
        is_well_formed,
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        ),
    )


def unquoted(field: Column) -> Column:
    """Unquote and unescape a valid CSV field, returning null if it is empty."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``. Numbers may have surrounding spaces and must be finite and in range."""
    if isinstance(data_type, IntegralType):
        return _parse_number(text, _INTEGER_PATTERN, data_type)
    if isinstance(data_type, DoubleType):
        number = _parse_number(text, _DECIMAL_PATTERN, data_type)
        return F.when(F.abs(number) < float("inf"), number)
    return text.try_cast(data_type)


def infer_narrowest_type(column: str) -> Column:
    """Return an aggregate that picks the first of int, bigint, double, date and string to fit all of a column's values.

    Each string maps to a bitmask of compatible types; a bitwise AND gives the types valid for the whole column.
    """
    int_bit = 1
    bigint_bit = 2
    double_bit = 4
    date_bit = 8
    type_mask_sql = rf"""bit_and(CASE
        WHEN {column} RLIKE r'\A{_INTEGER_PATTERN}\z' THEN {double_bit}
            + nvl2(try_cast({column} AS bigint), {bigint_bit}, 0)
            + if(try_cast({column} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}, {int_bit}, 0)
        WHEN {column} RLIKE r'\A{_DATE_PATTERN}\z' THEN nvl2(try_cast({column} AS date), {date_bit}, 0)
        WHEN {column} RLIKE r'\A(?:{_DECIMAL_PATTERN}|NaN)\z' THEN {double_bit}
        WHEN {column} IS NOT NULL THEN 0 END)"""
    type_bits = {
        "int": int_bit,
        "bigint": bigint_bit,
        "double": double_bit,
        "date": date_bit,
    }
    when_clauses = " ".join(
        f"WHEN {type_mask_sql} & {bit} != 0 THEN '{name}'"
        for name, bit in type_bits.items()
    )
    return F.expr(f"CASE {when_clauses} ELSE 'string' END")


def _parse_number(text: Column, pattern: str, data_type: DataType) -> Column:
    return F.when(text.rlike(rf"\A *+{pattern} *+\z"), text.try_cast(data_type))
