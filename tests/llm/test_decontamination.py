"""Sketch-based decontamination finds every pair that brute-force exact containment finds."""

import math
import re

import pyarrow as pa
import pytest

from ridgemill.llm import decontamination, jobs
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def _shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").upper())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def _find_all_leaks(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    shingled_items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := _shingles(text))
    ]
    containment_scores = (
        (row[0], item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for row in docs
        for doc_shingles in [_shingles(row[1])]
        for item_id, item_shingles in shingled_items
    )
    return {leak for leak in containment_scores if leak[2] >= 0.8}


def _make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    """Build documents and the benchmark items of various sizes that they quote.

    Each size is quoted in full, at the containment threshold, and one word below it.
    """
    sizes = [5, 6, 9, 14, 20, 21, 36, 37, 54, 104, 604]
    items = [(size, generate_text(100 + size, size)) for size in sizes]
    docs = make_edge_case_rows()
    for size, text in items:
        threshold_words = math.ceil(0.8 * (size - 4)) + 4
        for variant, length in enumerate([size, threshold_words, threshold_words - 1]):
            quote = ", ".join(split_words(text)[:length]).upper()
            docs.append(
                (
                    1000 * size + variant,
                    f"{generate_text(size, 3000)} {quote} {generate_text(variant)}",
                    "web",
                )
            )
    items += [
        (1, None),
        (2, " ?! "),
        (3, "two words"),
        (4, "one"),
        (None, generate_text(6, 30)),
        items[3],
    ]
    items += [(700 + n, generate_text(700 + n, 15)) for n in range(150)]
    docs.append((999, " ".join(text for _, text in items[-150:]), "web"))
    return docs, items + [(900, generate_text(3, 25)), (901, generate_text(5, 25))]


@pytest.mark.parametrize("joins", ["broadcast", "shuffled"])
def test_find_leaks_matches_brute_force(spark, request, joins):
    if joins == "shuffled":
        request.getfixturevalue("without_broadcasts")
    docs, items = _make_contaminated_corpus()
    expected = _find_all_leaks(docs, items)
    assert {(14_001, 14, 0.8), (604_001, 604, 0.8), (None, None, 1.0)} < expected
    leaks_df = decontamination.find_leaks(
        make_dataframe(spark, docs), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(leaks_df, expected)


def test_drops_only_contaminated_rows(spark):
    docs, items = _make_contaminated_corpus()
    docs_df = make_dataframe(spark, docs)
    clean_df = decontamination.drop_contaminated(
        docs_df, make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    expected = [row for row in docs if not _find_all_leaks([row], items)]
    assert_same_rows(clean_df.select("doc_id", "text", "source"), expected)


def test_job_returns_leak_flags_for_every_document(spark, sample_dir):
    docs = read_rows(sample_dir, "documents", "doc_id", "text")
    leaks = _find_all_leaks(docs, read_rows(sample_dir, "benchmark", "item_id", "text"))

    def compute_expected_flags(doc_id: int) -> tuple:
        matches = sorted(
            (-containment, item_id) for i, item_id, containment in leaks if i == doc_id
        )
        return (
            (True, len(matches), -matches[0][0], matches[0][1])
            if matches
            else (False, 0, 0.0, None)
        )

    assert leaks
    expected = [(doc_id, *compute_expected_flags(doc_id)) for doc_id, _ in docs]
    assert_same_rows(jobs.flag_benchmark_leaks(spark, sample_dir), expected)


def test_sketch_lengths_are_monotonic_and_bounded():
    lengths = decontamination.sketch_lengths(0.8, 1e-12)
    assert (
        lengths == sorted(lengths)
        and lengths[4] == 6
        and lengths[10] == lengths[-1] < 25
    )
    assert set(decontamination.sketch_lengths(1.0, 1e-12)) == {2}


def test_handles_empty_input(spark):
    docs_df = make_dataframe(spark, [(1, generate_text(1), "web")])
    items_df = make_dataframe(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert decontamination.flag_contaminated(
        make_dataframe(spark, []), items_df
    ).isEmpty()
    assert (
        decontamination.drop_contaminated(
            docs_df, make_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
