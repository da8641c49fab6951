"""Detect licence notices with a paragraph classifier and confirm them by template matching.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts the licence
families that are more likely than ``unknown``. Its temperature and the unknown class's bias are
calibrated on a holdout set. A prediction is confirmed only if the paragraph also contains most
bigrams of one of the family's templates.

Model size is bounded by the catalogue's vocabulary, regardless of corpus size. The model compiles
to a single expression of built-in functions, so a scan needs no shuffle, join or Python UDF.
"""

import json
import math
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    floor,
    from_json,
    inline,
    lit,
    log,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ridgemill.llm import licence_texts as texts
from ridgemill.llm.licence_texts import FAMILIES, LicenceFamily
from ridgemill.llm.quality_rules import STOP_WORDS
from ridgemill.llm.saved_models import load_fields, save_fields
from ridgemill.llm.steps import bounded_sample
from ridgemill.llm.text import bind_once, or_empty, shingles, terms
from ridgemill.sources.workspace import drop_staged, stage

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.75

# A paragraph ends at a blank line, or at sentence-ending punctuation followed by a newline.
_PARAGRAPH_END = r"[.!?]\r?\n|\n[ \t\r]*+\n"
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|©|rights|rechte|droits|derechos|public domain|permi[st]"
)
# Any notice scores many families above unknown, so all but the top one must match half a template.
_NAMED_SIMILARITY = 0.5
_EXAMPLES_PER_CLASS = 400
_WORD_DROPOUT_RATE = 0.1
_HOLDOUT_INTERVAL = 4
_TEMPERATURES = [0.5, 0.7, 1.0, 1.4, 2.0]
_UNKNOWN_LOGIT_SHIFTS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
_MODEL_NAME = "licence_model"


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from a single JSON string that Spark parses at planning time."""
    return from_json(lit(json.dumps(value)), schema)


def _literal_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    rows_array = _nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def _split_paragraphs(text: Column | str) -> Column:
    return split(or_empty(text), _PARAGRAPH_END)


def _ngrams(words: Column) -> Column:
    return bind_once(words, lambda tokens: concat(tokens, shingles(tokens, 2)))


def _distinct_bigrams(text: Column | str) -> Column:
    return array_distinct(
        shingles(F.filter(terms(text), lambda w: ~w.isin("A", "AN", "THE")), 2)
    )


def _softmax(logits: Column) -> Column:
    def normalise(exponentials: Column) -> Column:
        total = aggregate(exponentials, lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denom: transform(exponentials, lambda x: x / denom)
        )

    def stable_exp(values: Column) -> Column:
        return bind_once(
            array_max(values),
            lambda max_logit: transform(values, lambda x: exp(x - max_logit)),
        )

    return bind_once(bind_once(logits, stable_exp), normalise)


class LicenceModel(NamedTuple):
    """A trained licence classifier and the templates used to confirm its predictions.

    classes: class names, ``unknown`` followed by the licence families.
    intercepts: the intercept logit of each class.
    buckets: a hash table mapping each vocabulary n-gram to its per-class weights.
    templates: the bigrams of each template, grouped by class.
    """

    classes: list[str]
    intercepts: list[float]
    buckets: list[dict[str, list[float]]]
    templates: list[list[list[str]]]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        save_fields(spark, model_dir, _MODEL_NAME, self._asdict())

    @staticmethod
    def load(spark: SparkSession, model_dir: str) -> "LicenceModel":
        return LicenceModel(**load_fields(spark, model_dir, _MODEL_NAME))

    def findings(
        self, text: Column | str, min_probability: float = MIN_PROBABILITY
    ) -> Column:
        """Return ``probability``, ``similarity`` and ``family`` per paragraph and detected family.

        ``min_probability`` applies to a family's probability against the unknown class alone, since
        notices in the same paragraph split the probability mass. A template is ignored if more
        likely families already cover all its matched bigrams, as CC BY-NC does for CC BY.
        """
        slots = [
            {ngram: slot for slot, ngram in enumerate(bucket)}
            for bucket in self.buckets
        ]
        slots = _nested_literal(slots, "array<map<string, int>>")
        weights = [list(bucket.values()) for bucket in self.buckets]
        weights = _nested_literal(weights, "array<array<array<double>>>")
        templates = _nested_literal(self.templates, "array<array<array<string>>>")

        def lookup_index(ngram: Column) -> Column:
            bucket = pmod(F.hash(ngram), lit(len(self.buckets)))
            return slots[bucket][ngram] * len(self.buckets) + bucket

        def add_weights(logits: Column, index: Column) -> Column:
            ngram_weights = weights[index % len(self.buckets)][
                floor(index / len(self.buckets))
            ]
            return zip_with(logits, ngram_weights, lambda logit, weight: logit + weight)

        def select_candidates(probabilities: Column) -> Column:
            def meets_threshold(score: Column) -> Column:
                threshold = min_probability * (score["p"] + probabilities[0])
                return (score["label"] > 0) & (score["p"] >= threshold)

            scores = transform(
                probabilities, lambda p, i: struct(p.alias("p"), i.alias("label"))
            )
            return sort_array(F.filter(scores, meets_threshold), asc=False)

        def format_finding(finding: Column) -> Column:
            return struct(
                finding["p"].alias("probability"),
                finding["similarity"].alias("similarity"),
                lit(self.classes)[finding["label"]].alias("family"),
            )

        def classify(paragraph: Column) -> Column:
            def match_templates(candidates: Column, bigrams: Column) -> Column:
                def append_if_match(matches: Column, candidate: Column) -> Column:
                    accepted_templates = transform(
                        matches["label"], lambda label: templates[label]
                    )
                    covered_bigrams = flatten(flatten(accepted_templates))

                    def score_template(template: Column) -> Column:
                        overlap = array_intersect(bigrams, template)
                        has_new_bigrams = (
                            size(array_except(overlap, covered_bigrams)) > 0
                        )
                        return when(
                            has_new_bigrams, size(overlap) / size(template)
                        ).otherwise(0.0)

                    def update_matches(similarity: Column) -> Column:
                        finding = candidate.withField("similarity", similarity)
                        is_match = (size(matches) == 0) | (
                            similarity >= _NAMED_SIMILARITY
                        )
                        return when(
                            is_match, concat(matches, array(finding))
                        ).otherwise(matches)

                    similarities = transform(
                        templates[candidate["label"]], score_template
                    )
                    return bind_once(array_max(similarities), update_matches)

                no_matches = _nested_literal(
                    [], "array<struct<p: double, label: int, similarity: double>>"
                )
                return transform(
                    aggregate(candidates, no_matches, append_if_match), format_finding
                )

            def verify_candidates(candidates: Column) -> Column:
                matches = bind_once(
                    _distinct_bigrams(paragraph),
                    lambda bigrams: match_templates(candidates, bigrams),
                )
                return when(size(candidates) > 0, matches)

            def predict(known_indices: Column) -> Column:
                logits = aggregate(
                    known_indices,
                    _nested_literal(self.intercepts, "array<double>"),
                    add_weights,
                )
                return when(
                    size(known_indices) > 0,
                    bind_once(
                        bind_once(_softmax(logits), select_candidates),
                        verify_candidates,
                    ),
                )

            feature_indices = transform(_ngrams(terms(paragraph)), lookup_index)
            return bind_once(array_distinct(array_compact(feature_indices)), predict)

        return flatten(array_compact(transform(_split_paragraphs(text), classify)))

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        min_similarity: float = MIN_SIMILARITY,
    ) -> DataFrame:
        """Return each row's ``doc_id``, confirmed ``licences`` and most likely ``licence``.

        ``probability`` and template ``similarity`` refer to ``licence``. Ties are broken by higher
        similarity, then by the name that sorts last. If no notice is confirmed, as with null or
        empty text, ``licence`` is ``unknown`` and both scores are null. ``n_unconfirmed`` counts
        the predictions that no template confirmed. Each row is scanned independently and in full,
        so null or duplicate ids have no effect and empty input gives empty output. Other columns
        are ignored.
        """
        confirmed = F.filter(
            "findings", lambda finding: finding["similarity"] >= min_similarity
        )
        best_match = array_max(confirmed)
        findings_df = docs.select(
            "doc_id", self.findings("text", min_probability).alias("findings")
        )
        return findings_df.select(
            "doc_id",
            coalesce(best_match["family"], lit(UNKNOWN)).alias("licence"),
            best_match["probability"].alias("probability"),
            best_match["similarity"].alias("similarity"),
            sort_array(array_distinct(confirmed["family"])).alias("licences"),
            (size("findings") - size(confirmed)).alias("n_unconfirmed"),
        )


def _render_licence_phrases(
    family: LicenceFamily, templates: tuple[str, ...]
) -> list[str]:
    name_phrases = [
        template.format(name) for name in family.names for template in templates
    ]
    return [
        *name_phrases,
        *map(texts.SPDX_TEMPLATE.format, family.spdx_ids),
        *family.notices,
    ]


def _augment_examples(spark: SparkSession, classes: list[LicenceFamily]) -> DataFrame:
    """Build a roughly class-balanced dataset of licence phrases, augmented with word dropout."""
    phrases_by_class = [
        _render_licence_phrases(family, texts.SENTENCE_TEMPLATES) for family in classes
    ]
    rows = [
        {
            "label": label,
            "text": text,
            "copies": math.ceil(_EXAMPLES_PER_CLASS / len(phrases)),
        }
        for label, phrases in enumerate(phrases_by_class)
        for text in phrases
    ]

    def should_keep_word(_: Column, index: Column) -> Column:
        hash_bucket = pmod(xxhash64("text", "copy", index), lit(1000))
        return (col("copy") == 0) | (hash_bucket >= 1000 * _WORD_DROPOUT_RATE)

    return (
        _literal_dataframe(spark, rows, "label: int, text: string, copies: int")
        .withColumn("copy", explode(sequence(lit(0), "copies")))
        .select(
            "label", F.filter(terms("text"), should_keep_word), F.hash("text", "copy")
        )
        .toDF("label", "words", "draw")
    )


def _sample_background_paragraphs(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample corpus paragraphs without legal keywords as examples of the unknown class."""
    sample = bounded_sample(
        docs.select("doc_id", "text"), ["doc_id"], sample_size // 4 + 1
    )
    return (
        sample.select(explode(_split_paragraphs("text")).alias("text"))
        .filter(~col("text").rlike(_LEGAL_KEYWORD_PATTERN))
        .select(
            lit(0).alias("label"),
            terms("text").alias("words"),
            F.hash("text").alias("draw"),
        )
        .orderBy("draw", "words")
        .limit(sample_size)
    )


def _calibrate(holdout: DataFrame) -> tuple[float, float]:
    """Grid-search for the temperature and unknown-class logit shift that minimise log loss."""
    temperature = col("temperature")
    shift = col("shift")
    logits = transform(
        "logits", lambda x, i: x / temperature + shift * (i == 0).cast("int")
    )
    best_params = (
        holdout.withColumn("temperature", explode(lit(_TEMPERATURES)))
        .withColumn("shift", explode(lit(_UNKNOWN_LOGIT_SHIFTS)))
        .groupBy("temperature", "shift")
        .agg(avg(-log(_softmax(logits)[col("label")] + 1e-300)).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return best_params["temperature"], best_params["shift"]


def train_licence_model(
    docs: DataFrame,
    families: Mapping[str, LicenceFamily] = FAMILIES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train a classifier on the phrases of ``families``, with extra negatives from ``docs``.

    At most ``background_paragraphs`` are sampled from ``docs``, which may be empty. Features are
    the n-grams of the phrases, excluding those made up entirely of stop words.
    """
    spark = docs.sparkSession
    classes = {
        UNKNOWN: LicenceFamily(
            names=texts.OTHER_LICENCES, notices=texts.HARD_NEGATIVES
        ),
        **families,
    }

    def build_phrases(phrase_templates: tuple[str, ...]) -> DataFrame:
        labelled_phrases = enumerate(
            _render_licence_phrases(family, phrase_templates)
            for family in classes.values()
        )
        rows = [
            {"label": label, "text": text}
            for label, phrases in labelled_phrases
            for text in phrases
        ]
        return _literal_dataframe(spark, rows, "label: int, text: string")

    ngrams = build_phrases(texts.SENTENCE_TEMPLATES).select(
        explode(_ngrams(terms("text"))).alias("gram")
    )
    hashes = dict(ngrams.distinct().select("gram", F.hash("gram")).collect())
    vocabulary = sorted(
        ngram for ngram in hashes if not STOP_WORDS.issuperset(ngram.lower().split())
    )

    examples = stage(
        _augment_examples(spark, list(classes.values()))
        .union(_sample_background_paragraphs(docs, background_paragraphs))
        .select("label", _ngrams(col("words")).alias("grams"), "draw")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    features = vectorizer.transform(examples)
    is_holdout = col("draw") % _HOLDOUT_INTERVAL == 0
    estimator = LogisticRegression(
        family="multinomial",
        regParam=3e-4,
        standardization=False,
        tol=1e-4,
        maxIter=1000,
    )
    model = estimator.fit(features.filter(~is_holdout))
    predictions = model.transform(features.filter(is_holdout))
    temperature, shift = _calibrate(
        predictions.withColumn("logits", vector_to_array("rawPrediction"))
    )
    drop_staged(examples)

    intercepts = model.interceptVector.toArray() / temperature
    intercepts[0] += shift
    buckets = [{} for _ in vocabulary]
    for ngram, weights in zip(
        vocabulary, model.coefficientMatrix.toArray().T / temperature
    ):
        buckets[hashes[ngram] % len(buckets)][ngram] = np.round(weights, 3).tolist()
    templates = [[] for _ in classes]
    template_bigrams = build_phrases(texts.NAME_TEMPLATES).select(
        "label", _distinct_bigrams("text")
    )
    for label, bigrams in template_bigrams.collect():
        templates[label].append(bigrams)
    return LicenceModel(list(classes), intercepts.tolist(), buckets, templates)
