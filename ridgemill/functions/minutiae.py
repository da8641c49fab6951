"""Expressions for a template's minutiae list: one ``x y theta quality`` line per minutia.

In arrays, each minutia is packed into a bigint of four 16-bit fields. These arrays sort by x, y,
theta and quality, and Spark deduplicates and sorts them several times faster than struct arrays.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
)

from ridgemill.functions.text import bind

FIELDS = ("x", "y", "theta", "quality")
FIELD_MAX = 9999
RELIABLE_QUALITY = 50

MINUTIA_LINE = r"[ \t\r]*[0-9]{1,4}(?:[ \t\r]+[0-9]{1,4}){3}[ \t\r]*"
_MALFORMED_LINE_PATTERN = rf"(?md)^(?!{MINUTIA_LINE}$).+"
_CANONICAL_TEXT_PATTERN = r"\A(?:[0-9]{1,4} [0-9]{1,4} [0-9]{1,4} [0-9]{1,4}\n)++\z"


def pack(*fields: Column) -> Column:
    """Pack four integers from 0 to FIELD_MAX into one bigint, preserving tuple sort order."""
    first, second, third, fourth = (field.cast("bigint") for field in fields)
    return shiftleft(first, 48) + shiftleft(second, 32) + shiftleft(third, 16) + fourth


def unpack(packed: Column) -> list[Column]:
    return [
        shiftright(packed, bits).bitwiseAND(0xFFFF).cast("int")
        for bits in (48, 32, 16, 0)
    ]


def is_canonical(xyt: Column) -> Column:
    """Check that every line is a minutia delimited by single spaces, as in detector output."""
    return xyt.rlike(_CANONICAL_TEXT_PATTERN)


def is_minutia(line: Column) -> Column:
    return line.rlike(rf"\A{MINUTIA_LINE}\z")


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]+"), 0)


def _split_canonical_numbers(xyt: Column) -> Column:
    return split(rtrim(replace(xyt, lit("\n"), lit(" "))), " ")


def _pack_minutia_tokens(tokens: Column) -> Column:
    def pack_numbers(numbers: Column) -> Column:
        slots = array_repeat(lit(0), shiftright(size(numbers), 2))
        return transform(
            slots, lambda _, i: pack(*(numbers[i * 4 + k] for k in range(4)))
        )

    return bind(tokens.cast("array<bigint>"), pack_numbers)


def distinct_minutiae(xyt: Column) -> Column:
    """Return distinct packed minutiae, skipping malformed lines and treating null text as empty."""
    well_formed = regexp_replace(coalesce(xyt, lit("")), _MALFORMED_LINE_PATTERN, "")
    tokens = when(is_canonical(xyt), _split_canonical_numbers(xyt)).otherwise(
        _extract_numbers(well_formed)
    )
    return array_distinct(_pack_minutia_tokens(tokens))


def minutiae_by_line(xyt: Column) -> Column:
    """Return one packed minutia per line, with null for lines that are not valid minutiae."""
    parsed_by_line = transform(
        split(xyt, "\n"),
        lambda line: when(
            is_minutia(line), _pack_minutia_tokens(_extract_numbers(line))[0]
        ),
    )
    parsed_in_bulk = _pack_minutia_tokens(_split_canonical_numbers(xyt))
    return when(is_canonical(xyt), parsed_in_bulk).otherwise(parsed_by_line)


def minutia_quality(minutia: Column) -> Column:
    return unpack(minutia)[3]


def count_reliable(minutiae: Column) -> Column:
    return size(
        F.filter(minutiae, lambda minutia: minutia_quality(minutia) >= RELIABLE_QUALITY)
    )


def top_minutiae_by_quality(minutiae: Column, limit: int) -> Column:
    """Return the ``limit`` highest-quality minutiae, breaking ties by x, y and theta."""

    def to_key(minutia: Column) -> Column:
        x, y, theta, quality = unpack(minutia)
        return pack(FIELD_MAX - quality, x, y, theta)

    def from_key(sort_key: Column) -> Column:
        inverted_quality, x, y, theta = unpack(sort_key)
        return pack(x, y, theta, FIELD_MAX - inverted_quality)

    return transform(
        F.slice(sort_array(transform(minutiae, to_key)), 1, limit), from_key
    )


def format_minutiae(minutiae: Column) -> Column:
    """Format packed minutiae as canonical text, in ascending order."""

    def format_line(minutia: Column) -> Column:
        numbers = (field.cast("string") for field in unpack(minutia))
        return concat(concat_ws(" ", *numbers), lit("\n"))

    return array_join(transform(sort_array(minutiae), format_line), "")
