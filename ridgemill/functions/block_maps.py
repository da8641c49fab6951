"""Block maps of a stored template: 16 x 16 integers, one per block of 32 x 32 pixels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    replace,
    size,
    split,
    when,
)

MAP_SIDE = 16
MAP_BLOCKS = MAP_SIDE * MAP_SIDE
BLOCK_PIXELS = 32
DIRECTIONS = 16
NO_DIRECTION = -1

# Inclusive value ranges of the direction, quality, low-contrast, low-flow and high-curve maps.
VALUE_RANGES = {
    "dm": (-1, 15),
    "qm": (0, 4),
    "lcm": (0, 1),
    "lfm": (0, 1),
    "hcm": (0, 1),
}


def parse_map(name: str) -> Column:
    """Parse map column ``name`` into an integer array without validating it."""
    # Splitting on a literal space is much faster than splitting on a regex.
    text = F.col(name)
    for whitespace in "\n\r\t\f\v":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "").try_cast("array<int>")


def is_valid(name: str, values: Column) -> Column:
    """Check that ``values`` has one non-null value per block, within the range for map ``name``."""
    min_value, max_value = VALUE_RANGES[name]
    # array_contains returns null for an absent value if the array contains a null. A lambda could
    # also detect nulls, but Spark would interpret it element by element.
    has_no_nulls = array_contains(values, max_value + 1).isNotNull()
    is_complete = (size(values) == MAP_BLOCKS) & has_no_nulls
    return (
        is_complete
        & (array_min(values) >= min_value)
        & (array_max(values) <= max_value)
    )


def parse_map_if_valid(name: str) -> Column:
    """Wrap parsed map column ``name`` in a one-element array, or return an empty array if invalid.

    Exploding it keeps the valid rows and parses each once; a filter would parse them twice.
    """
    return F.filter(array(parse_map(name)), lambda values: is_valid(name, values))


def map_values(name: str) -> Column:
    """Return the 256 row-major values of map column ``name``, or null if missing or invalid."""
    return get(parse_map_if_valid(name), 0)


def count_blocks_at_least(name: str, threshold: int) -> Column:
    """Count blocks of map column ``name`` at or above ``threshold``; null if the map is invalid.

    For the common case of 256 single digits, a fast path counts them without parsing the map.
    """
    text = F.col(name)
    max_value = VALUE_RANGES[name][1]
    single_digits = text.rlike(rf"\A(?:[0-{max_value}][ \n]){{{MAP_BLOCKS}}}\z")
    stripped = text
    for digit in range(threshold, max_value + 1):
        stripped = replace(stripped, lit(str(digit)))
    count = array_size(F.filter(map_values(name), lambda value: value >= threshold))
    return when(single_digits, octet_length(text) - octet_length(stripped)).otherwise(
        count
    )


def block_index(pixel: Column) -> Column:
    return floor(pixel / BLOCK_PIXELS).cast("int")


def value_at(values: Column, x: Column, y: Column) -> Column:
    """Return the map value at a pixel, or null if the pixel is outside the map."""
    row, col = block_index(y), block_index(x)
    return when((row < MAP_SIDE) & (col < MAP_SIDE), get(values, row * MAP_SIDE + col))


def direction_step(start: Column, end: Column) -> Column:
    """Return the shortest signed rotation between two ridge directions, from -8 to 7 steps."""
    return pmod(end - start + DIRECTIONS // 2, lit(DIRECTIONS)) - DIRECTIONS // 2
