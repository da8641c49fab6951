"""Jobs that run each corpus operator over its full input table with production parameters.

``data_dir`` holds the tables ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic). Jobs write any output files
to ``out_dir``, which defaults to a new folder under the cluster's shared folder.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    when,
)

from ridgemill.llm import decontamination, mixing, quality_rules, simhash
from ridgemill.llm.licences import LicenceModel, train_licence_model
from ridgemill.llm.ngram_model import train_ngram_model
from ridgemill.llm.quality_model import QualityModel, fit_quality_model
from ridgemill.llm.token_counts import count_tokens
from ridgemill.llm.token_shards import write_token_shards
from ridgemill.llm.warc import write_archive
from ridgemill.sources.inputs import read_table

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
FOLDS, HELD_OUT_FOLD = 7, 2
JUNK, TOXIC, CLEAN = GRADES = range(3)


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_and_verify(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    tokenizer_path = _tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return (
        write_token_shards(docs, out_dir, tokenizer_path, END_ID)
        .documents()
        .select(
            "doc_id",
            "start",
            expr("length(ids) div 4").alias("n_tokens"),
            crc32("ids").alias("ids_crc32"),
        )
    )


def plan_training_mix(docs: DataFrame, seed: int = 0) -> mixing.Mix:
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS, seed=seed)


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as wavelet shards, then read back and summarise each document."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages as indexed WARC archives, then look up each page's record through the index."""
    pages = read_table(spark, data_dir, "pages")
    return (
        write_archive(pages, out_dir)
        .pages(pages)
        .select(
            "page_id",
            length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            "refers_to",
        )
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on every document and list the rules it fails."""
    results = quality_rules.evaluate_rules(read_table(spark, data_dir, "documents"))
    base_rule_names = lit([rule.measure for rule in quality_rules.BASE_RULES])
    return results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def mix_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mix the sources by weight and return the number of words sampled from each document."""
    mix = plan_training_mix(read_table(spark, data_dir, "documents"), seed)
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def scan_licences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Detect the licence families whose notices appear in each document.

    Trains a new model unless ``model_dir`` points to an earlier run's ``out_dir``.
    """
    docs = read_table(spark, data_dir, "documents")
    model = (
        LicenceModel.load(spark, model_dir) if model_dir else train_licence_model(docs)
    )
    if out_dir:
        model.save(spark, out_dir)
    return model.scan(docs)


def score_with_ngrams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a trigram model with one fold held out, then score all documents."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    held_out = fold.eqNullSafe(HELD_OUT_FOLD)
    model = train_ngram_model(docs.filter(~held_out), out_dir, with_scores=True)
    scores = model.training_scores.unionByName(model.score(docs.filter(held_out)))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.design.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map labels to ordinal grades: junk, then well-formed but toxic, then clean.

    The grade is null when null labels leave it undetermined.
    """
    grade = (
        when(col("quality") == 0, JUNK)
        .when(col("toxic") == 1, TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def grade_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit an ordinal quality model to the labels and keep the documents predicted to be clean.

    If ``model_dir`` is an earlier run's ``out_dir``, its model is loaded and no labels are needed.
    """
    docs = read_table(spark, data_dir, "documents")
    if model_dir:
        model = QualityModel.load(spark, model_dir)
    else:
        ratings = labels_to_grades(read_table(spark, data_dir, "labels"))
        model = fit_quality_model(docs, ratings, len(GRADES))
    if out_dir:
        model.save(spark, out_dir)
    return model.grade(docs, min_grade=CLEAN)


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, _tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


TOPICS = {
    "judging documents": (
        apply_quality_rules,
        grade_documents,
        score_with_ngrams,
        scan_licences,
    ),
    "copies and leaks": (cluster_near_duplicates, flag_benchmark_leaks),
    "the training set": (count_document_tokens, mix_sources, tokenize_documents),
    "web archives": (archive_pages,),
}
