"""Column expressions that turn delivered text into genres, fields and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# What catalogs write in place of a genre list.
NO_GENRES = "(no genres listed)"

WHITE_SPACE = r"\p{IsWhite_Space}"
PADDING = " \t"

# One RFC 4180 field. Possessive matching needs no stack, however long the field is.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_white_space(text: Column) -> Column:
    """Strip all Unicode white space, where ``trim`` strips only spaces."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def strip_padding(text: Column) -> Column:
    """Strip spaces and tabs."""
    return btrim(text, lit(PADDING))


def strip_byte_order_mark(text: Column) -> Column:
    return regexp_replace(text, "\\A\ufeff", "")


def genre_list(genres: Column) -> Column:
    """The stripped, non-empty names between ``|`` signs, in order; never null."""
    names = transform(split(genres, r"\|"), strip_white_space)
    listed = strip_white_space(genres) != NO_GENRES
    return when(listed, array_remove(names, "")).otherwise(array())


def split_csv_line(line: Column) -> Column:
    """The fields of one CSV line, still quoted; null if its quoting is broken."""
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        regexp_extract_all(concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """The value of one of ``csv_fields``."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_integer(text: Column) -> Column:
    """Optionally signed ASCII digits that fit 64 bits; null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """A decimal number with optional sign, point and exponent; null for anything else."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
