"""Each pipeline stage processes the output of the previous stage."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ridgemill.llm import decontamination, quality_rules, simhash
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    make_arrow_table,
    split_words,
)
from tests.llm.test_decontamination import ITEMS_SCHEMA
from tests.support import get_file_mtimes, read_output_table, to_sorted_tuples

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def _collect_doc_ids(df) -> list:
    return to_sorted_tuples(df.select("doc_id"))


def test_pipeline_applies_every_stage_and_skips_them_on_rerun(
    spark, sample_dir, sample_docs, out_dir
):
    result = corpus_pipeline.run(spark, sample_dir, out_dir).orderBy("start").collect()
    filtered_df, deduped_df, clean_df, mixed_df = (
        read_output_table(spark, out_dir, name) for name in STAGE_NAMES[:4]
    )
    assert all(
        df.dtypes == sample_docs.dtypes
        for df in (filtered_df, deduped_df, clean_df, mixed_df)
    )
    assert (
        sample_docs.count()
        > filtered_df.count()
        > deduped_df.count()
        > clean_df.count()
    )

    benchmark_df = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    assert _collect_doc_ids(filtered_df) == _collect_doc_ids(
        quality_rules.evaluate_rules(sample_docs).filter("kept")
    )
    components_df = simhash.find_near_duplicates(filtered_df)
    assert _collect_doc_ids(deduped_df) == _collect_doc_ids(
        components_df.filter("doc_id = component_id")
    )
    flagged_df = decontamination.flag_contaminated(deduped_df, benchmark_df)
    assert _collect_doc_ids(clean_df) == _collect_doc_ids(
        flagged_df.filter("NOT contaminated")
    )

    copy_counts = Counter(to_sorted_tuples(mixed_df))
    assert set(copy_counts) < set(to_sorted_tuples(clean_df)) and set(
        copy_counts.values()
    ) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(r.text)) for r in df.collect())
        for df in (clean_df, mixed_df)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    assert [row.doc_id for row in result] == sorted(
        doc_id for (doc_id,) in _collect_doc_ids(mixed_df)
    )
    assert [row.start for row in result] == [
        0,
        *accumulate(row.n_tokens for row in result[:-1]),
    ]
    assert list(Path(out_dir, "tokens").glob("*.wavelet"))

    mtimes_before = get_file_mtimes(out_dir)
    assert corpus_pipeline.run(spark, sample_dir, out_dir).count() == len(result)
    assert get_file_mtimes(out_dir) == mtimes_before


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, out_dir, rows):
    docs_df = make_dataframe(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        make_arrow_table([(1, generate_text(4, 30)), (2, None)], ITEMS_SCHEMA),
        tmp_path / "benchmark.parquet",
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), out_dir)
    clean_df, mixed_df = (
        read_output_table(spark, out_dir, name) for name in STAGE_NAMES[2:4]
    )
    assert _collect_doc_ids(clean_df) == to_sorted_tuples(
        zip([71, 500, 502, 503, None, 2**63 - 1] if rows else [])
    )
    assert mixed_df.columns == docs_df.columns and _collect_doc_ids(
        result_df
    ) == _collect_doc_ids(mixed_df)
