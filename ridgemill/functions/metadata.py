"""Image metadata: sidecar parsing and code normalisation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    nullif,
    split_part,
    trim,
    upper,
    when,
)

from ridgemill.functions.text import decode_utf8_lenient

SIDECAR_FIELDS = ("gender", "pattern_class", "history")
GENDERS = ("M", "F")
# Arch, left loop, right loop, tented arch, whorl.
PATTERN_CLASSES = ("A", "L", "R", "T", "W")
UNKNOWN = "unknown"


def parse_sidecar_values(sidecar: Column) -> list[Column]:
    """Parse a sidecar's ``label: value`` lines by position; missing values are null."""
    text = decode_utf8_lenient(sidecar)

    def parse_value(line_no: int) -> Column:
        line = split_part(text, lit("\n"), lit(line_no))
        raw_value = split_part(line, lit(": "), lit(2))
        return nullif(btrim(raw_value, lit(" \t\r")), lit(""))

    return [
        parse_value(line_no).alias(name)
        for line_no, name in enumerate(SIDECAR_FIELDS, 1)
    ]


def has_all_values() -> Column:
    has_gender, has_class, has_history = (
        col(name).isNotNull() for name in SIDECAR_FIELDS
    )
    return has_gender & has_class & has_history


def normalise_code(text: Column | str, valid_codes: Sequence[str]) -> Column:
    """Trim and upper-case a code; return null if it is not in ``valid_codes``."""
    code = upper(trim(text))
    return when(code.isin(*valid_codes), code)


def code_or_unknown(text: Column | str, valid_codes: Sequence[str]) -> Column:
    return coalesce(normalise_code(text, valid_codes), lit(UNKNOWN))
