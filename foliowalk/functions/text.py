"""Strict parsing and formatting of the text found in quote files, member lists and value lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from foliowalk.functions.numbers import as_column

# These patterns end in \z because Java's $ also matches before a final line break.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^[0-9]+\z"
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def parse_day(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column | str) -> Column:
    """Parse ASCII digits as a 64-bit integer, returning null on overflow or for any other input."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def clean_field(text: Column | str) -> Column:
    """Trim spaces and control characters from a member list field, then remove all double quotes."""
    return replace(btrim(text, lit(_TRIM_CHARS)), lit('"'))


def ticker_from_path(path: Column | str) -> Column:
    """The last path segment without its final ``.csv``, so that ``data/BRK.B.csv`` gives ``BRK.B``."""
    return regexp_replace(substring_index(path, "/", -1), r"\.csv\z", "")


def csv_line(path_id: Column | str, day: Column | str, value: Column | str) -> Column:
    """Format an ``id,yyyy-MM-dd,value`` line. The value is not rounded and round-trips to the same double."""
    return concat_ws(
        ",", *(as_column(field).cast("string") for field in (path_id, day, value))
    )
