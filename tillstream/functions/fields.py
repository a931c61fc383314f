"""Validation and strict parsing of record fields. Invalid strings parse to null."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    regexp_like,
    regexp_replace,
    sha2,
    timestamp_seconds,
    trim,
    when,
)

# The space and all ASCII control characters below it (0x00-0x20).
_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# 9999-12-31 23:59:59 UTC
_MAX_EPOCH_SECONDS = 253402300799


def all_not_null(*columns: str) -> Column:
    """Return true where none of the given columns is null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns), lit(True))


def first_missing_reason(*columns: str) -> Column:
    """Return ``missing_<name>`` for the first of the given columns that is null."""
    return coalesce(*(when(col(name).isNull(), f"missing_{name}") for name in columns))


def is_blank(text: Column | str) -> Column:
    """Return true if the string is empty or only spaces, and null if it is null."""
    return trim(text) == ""


def trim_padding(text: Column | str) -> Column:
    return btrim(text, lit(_TRIM_CHARS))


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``; null if malformed or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(sql_type))


def from_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds up to the year 9999, which rejects millisecond timestamps."""
    seconds = to_integer(text)
    return timestamp_seconds(when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def to_safe_dir_name(column: str) -> Column:
    """Map each string to a short, unique directory name.

    Safe values are kept as is; others become a sanitized prefix plus a hash. The result never
    looks like a number or a date and never needs escaping.
    """
    text = col(column)
    prefix = regexp_replace(left(text, lit(32)), r"[^\w-]", "_")
    hashed_name = concat_ws(".", lit("x"), prefix, left(sha2(text, 256), lit(32)))
    is_safe = regexp_like(text, lit(r"\A[a-z][a-z0-9_-]{0,63}\z"))
    return when(is_safe, text).otherwise(hashed_name)
