"""Heuristic quality rules: a table of thresholds, compiled into one expression over the text.

The expression uses only built-in functions, so it runs in the same stage as the scan, needs no
shuffle or Python UDF, and also works on streaming DataFrames.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ridgemill.llm.text import WORD, bind_once, or_empty, shingles, words


class Rule(NamedTuple):
    """A text passes if ``measure`` lies within the inclusive bounds."""

    measure: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


BASE_RULES = (
    Rule("n_words", at_least=50),
    Rule("repeat_word_ratio", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("mean_word_length", at_least=3, at_most=12),
    Rule("symbol_ratio", at_most=0.1),
    Rule("exclamation_ratio", at_most=0.25),
    Rule("letter_word_ratio", at_least=0.7),
    Rule("stop_word_ratio", at_least=0.04),
    Rule("dup_line_ratio", at_most=0.5),
    Rule("bullet_line_ratio", at_most=0.9),
    Rule("ellipsis_line_ratio", at_most=0.3),
    Rule("words_per_line", at_least=3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by be this are at from have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_ALPHA_WORD_PATTERN = r"(?<!\S)[^\s\p{L}]++(?!\S)"
_BULLET_PATTERN = r"\A\s*[-*•‣◦]"
_ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*\z"
_REPEAT_WIDTH = 3


def _count_repeat_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes the duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(sorted_ngrams, i + step)["window"] for step in (-1, 1))
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        spans = transform(
            starts, lambda i: array(*(i + k for k in range(_REPEAT_WIDTH)))
        )
        return size(array_distinct(flatten(spans)))

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            bind_once(sort_array(indexed), count_covered_words)
        )

    return bind_once(shingles(tokens, _REPEAT_WIDTH), count_repeats)


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def compute_counts(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeat_words(tokens),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_forms))
            ),
            "n_letter_words": size(tokens)
            - regexp_count(text, lit(_NON_ALPHA_WORD_PATTERN)),
            "n_exclamations": regexp_count(text, lit("!")),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_PATTERN))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.rlike(_ELLIPSIS_PATTERN))
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        struct(words(text).alias("words"), lines.alias("lines")), compute_counts
    )


# Maps each ratio to its (numerator, denominator) counts. A zero denominator gives a ratio of zero.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def compile_rules(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Build a struct column of the text's ``counts``, ``failed_rules`` (by measure) and ``kept``.

    A rule may reference any count or any key of ``RATIOS``. Lines without words aren't counted.
    """

    def evaluate(counts: Column) -> Column:
        def check_rule(rule: Rule) -> Column:
            if rule.measure in RATIOS:
                numerator, denominator = RATIOS[rule.measure]
                value = counts[numerator] / greatest(counts[denominator], lit(1))
            else:
                value = counts[rule.measure]
            return when(~value.between(rule.at_least, rule.at_most), lit(rule.measure))

        failed = array_compact(array(*map(check_rule, rules)).cast("array<string>"))
        passed = size(failed) == 0
        return struct(
            counts.alias("counts"), failed.alias("failed_rules"), passed.alias("kept")
        )

    return bind_once(_text_counts(or_empty(text), stop_words), evaluate)


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, ``failed_rules`` and ``kept`` for each row.

    Rows are evaluated independently on their full text, so null or duplicate ids have no effect
    and empty input returns an empty result. Null text has zero counts. Bounds are inclusive. Other
    columns are ignored.
    """
    evaluated = docs.select(
        "doc_id", compile_rules("text", rules, stop_words).alias("verdict")
    )
    return evaluated.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", "verdict.kept"
    )


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_rules`` marks as ``kept``, with all columns unchanged."""
    return docs.filter(compile_rules("text", rules, stop_words)["kept"])
