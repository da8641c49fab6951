"""Deterministic keys and sampling hashes, so that retries and reruns produce the same results."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def image_key(png_path: Column | str) -> Column:
    """Hash the source path, so identical images at different paths get distinct keys."""
    return md5(png_path)


def template_key(image_id: Column | str) -> Column:
    return md5(image_id)


def pair_key(first: Column | str, second: Column | str) -> Column:
    """Build the composite key of a membership (template, group) or a score (probe, gallery)."""
    return md5(concat(md5(first), second))


def sampling_hash(group_name: Column, key: Column) -> Column:
    """Hash a key to 32 hex digits, salted by group name so groups are sampled independently."""
    return md5(concat(group_name, lit(":"), key.cast("string")))


def exact_fraction(fraction: float) -> Fraction:
    """Convert a float via its decimal representation to avoid binary floating-point error."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, not at {fraction}")
    return Fraction(str(fraction))


def is_sampled(group_name: str, key: Column, fraction: float) -> Column:
    """Test membership in a deterministic Bernoulli sample. Raising the fraction only adds rows."""
    bucket = conv(substring(sampling_hash(lit(group_name), key), 1, 8), 16, 10).cast(
        "bigint"
    )
    return bucket < math.ceil(exact_fraction(fraction) * 2**32)


def is_held_out(key: Column | str) -> Column:
    """Check whether a key is in the 25% holdout set, used for evaluation and never for training."""
    return md5(key) < "4"
