"""Small text and expression helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, make_valid_utf8, transform, try_validate_utf8


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def decode_utf8_strict(raw: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(raw.cast("string"))


def decode_utf8_lenient(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))
