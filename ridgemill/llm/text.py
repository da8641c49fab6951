"""Column expressions for document text. All of them treat null text as empty."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[\p{L}\p{M}\p{N}]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(or_empty(text), lit(WORD)).cast("bigint")


def terms(text: Column | str) -> Column:
    """Extract alphanumeric terms in uppercase, which unlike lowercase equates sharp s and SS."""
    return regexp_extract_all(upper(or_empty(text)), lit(TERM), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark reuses no results across lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def spaced(*parts: Column) -> Column:
    return concat_ws(" ", *parts)


def shingles(
    tokens: Column, width: int, combine: Callable[..., Column] = spaced
) -> Column:
    """Return all ``width``-token shingles, with duplicates. Fewer tokens give one short shingle."""

    def build_shingles(bound: Column) -> Column:
        starts = sequence(lit(0), greatest(size(bound) - width, lit(0)))
        starts = when(size(bound) > 0, starts).otherwise(array().cast("array<int>"))
        return transform(
            starts, lambda i: combine(*(get(bound, i + k) for k in range(width)))
        )

    return bind_once(tokens, build_shingles)


def document_key() -> Column:
    """Build a key that disambiguates null or duplicate ``doc_id``. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("document")
