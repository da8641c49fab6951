"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return rows of ``documents`` with their columns unchanged. The handling of nulls,
duplicate rows and empty tables is documented on the operator that each stage calls.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridgemill.llm import decontamination, jobs, mixing, quality_rules, simhash
from ridgemill.session import build_session
from ridgemill.sources.inputs import read_table
from ridgemill.sources.workspace import Workspace, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the weighted source mix; each appears zero, one or two times."""
    return mixing.resample_documents(docs, jobs.plan_training_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back and return each row's location, length and checksum."""
    return jobs.encode_and_verify(docs, out_dir)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read.

    A rerun with the same input and output directories resumes after the last completed stage.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    upstream_id = str(sf_dir)
    for name, stage in STAGES:
        table = workspace.table(name)
        if stage is write_tokens:
            stage = partial(stage, out_dir=workspace.folder)
        if not table.exists() or table.about().get("made_from") != upstream_id:
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir), {"made_from": upstream_id})
        docs = table.read()
        upstream_id = table.about()["generation"]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    options = parser.parse_args()
    run(
        build_session("corpus pipeline"), options.data_dir, options.out_dir
    ).summary().show()
