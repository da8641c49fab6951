"""Scoring templates: all probes against a gallery, or a given list of pairs."""

import operator
from collections.abc import Callable
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, isnotnull, isnull, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridgemill.functions.keys import pair_key
from ridgemill.kernels import linking, overlay, scoring
from ridgemill.kernels.edges import Edges, build_edges, text_slices
from ridgemill.operators.balance import (
    broadcast_if_small,
    look_up,
    repartition_for_parallelism,
)
from ridgemill.operators.ranking import top_per_group
from ridgemill.operators.tiling import Comparer, PairFilter, Sides, compare_all
from ridgemill.sources.workspace import stage

ACCEPT_SCORE = 30
PAIR_COLUMNS = ["probe_template_id", "gallery_template_id"]
SCORE_COLUMNS = [*PAIR_COLUMNS, "probe_id", "gallery_id", "score"]
CLAIM_COLUMNS = ["probe_template_id", "claimed_template_id"]

EDGE_SCORE = Comparer("xyt", "score int", scoring.edge_scores_across, "edges")
LINKED_SCORE = Comparer("xyt", "score int", linking.linked_scores_across, "linked")
DOT_PRODUCT = Comparer("embedding", "score double", scoring.dot_products_across)
FLOW_SIMILARITY = Comparer("directions", "likeness int", scoring.flow_likeness_across)

_SCORE_OR_FAILURE = "score int, failure_reason string"
OVERLAY = Comparer("xyt", _SCORE_OR_FAILURE, overlay.coinciding_across, "overlay")
STRICT_OVERLAY = Comparer(
    "xyt", _SCORE_OR_FAILURE, overlay.coinciding_if_any, "strict_overlay"
)
SCORERS = {
    scorer.name: scorer
    for scorer in (EDGE_SCORE, LINKED_SCORE, OVERLAY, STRICT_OVERLAY)
}

Scorer = Callable[[str | None, str | None], int]


def make_pairwise_comparer(scorer: Scorer) -> Comparer:
    """A comparer from a function of two ``xyt`` texts. A pair on which it raises fails alone."""

    def attempt(probe: str | None, other: str | None) -> tuple[int | None, str | None]:
        try:
            score = operator.index(scorer(probe, other))
        except Exception as error:
            return None, repr(error)
        return (
            (score, None)
            if -(2**31) <= score < 2**31
            else (None, f"{score} is out of range")
        )

    def compare(probes: pa.Array, gallery: pa.Array) -> list[np.ndarray]:
        outcomes = starmap(attempt, product(probes.to_pylist(), gallery.to_pylist()))
        return [
            np.array(column, object).reshape(len(probes), -1)
            for column in zip(*outcomes)
        ]

    return Comparer("xyt", _SCORE_OR_FAILURE, compare)


def as_comparer(scorer: Scorer | Comparer) -> Comparer:
    return scorer if isinstance(scorer, Comparer) else make_pairwise_comparer(scorer)


def group_roles(members: DataFrame, probe_name: str, gallery_name: str) -> DataFrame:
    """One row per template of either group: which sides it is on, and since when."""
    name = col("group_name")
    roles = (
        members.where(name.isin(probe_name, gallery_name))
        .groupBy("template_id")
        .agg(
            F.min(when(name == probe_name, col("added_at"))).alias("probe_since"),
            F.min(when(name == gallery_name, col("added_at"))).alias("gallery_since"),
        )
    )
    return roles.withColumns(
        {"is_probe": isnotnull("probe_since"), "is_gallery": isnotnull("gallery_since")}
    )


def filter_to_groups(
    members: DataFrame, templates: DataFrame, probe_name: str, gallery_name: str
) -> DataFrame:
    """The rows of ``templates`` in the two named groups, with ``is_probe`` and ``is_gallery``."""
    roles = group_roles(members, probe_name, gallery_name).drop(
        "probe_since", "gallery_since"
    )
    return templates.join(broadcast_if_small(roles, templates), "template_id")


def match(
    sides: Sides,
    comparer: Comparer = EDGE_SCORE,
    keep: PairFilter = PairFilter(),
    lane: str | None = None,
) -> DataFrame:
    """Rows of a score table, in which ``probe_id`` and ``gallery_id`` are the two images.

    A pair for which the comparer gives a ``failure_reason`` has no score.
    """
    scores = compare_all(sides, comparer, keep, lane).withColumnsRenamed(
        {"probe_image_id": "probe_id", "gallery_image_id": "gallery_id"}
    )
    if "failure_reason" not in scores.columns:
        return scores
    return scores.withColumn("score", when(isnull("failure_reason"), col("score")))


def top_gallery_images(sides: Sides, top: int, lane: str | None = None) -> DataFrame:
    """Each probe's ``top`` gallery images, its own aside; an image scores as its best template.

    Each tile hands on only its own best images, so the full score table is never shuffled.
    """
    per_image = (
        match(
            sides,
            keep=PairFilter(differing="image_id", best=top, best_of="image_id"),
            lane=lane,
        )
        .groupBy("probe_template_id", "gallery_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_group(
        per_image, ["probe_template_id"], [desc("score"), "gallery_id"], top
    )
    return ranked.select("probe_template_id", "place", "gallery_id", "score")


class Measure(NamedTuple):
    """``take`` maps the edges of two equally long batches to one array per column of ``gives``."""

    gives: str
    take: Callable[[Edges, Edges], list[np.ndarray]]


EDGE_COUNTS = Measure("fewer_edges int, more_edges int", scoring.edge_counts_in_pairs)
# The number of compatible edge pairs; 0 if either template has no edges.
SCORE = Measure("score int", scoring.edge_scores_in_pairs)
# The same score, the rotation that most of those edge pairs agree on, and their number.
ROTATION = Measure(
    "score int, rotation int, consistent int", scoring.rotations_in_pairs
)
# The linked score, and the turn and shift that lay the probe onto the other print.
PLACEMENT = Measure(
    "linked int, degrees double, shift_x double, shift_y double",
    linking.placements_in_pairs,
)


def compute_measures(
    probe_xyt: Column | str, other_xyt: Column | str, *measures: Measure
) -> Column:
    """A struct of the given measures of two templates, which are parsed once for all of them."""
    record = StructType.fromDDL(", ".join(measure.gives for measure in measures))
    fields = list(to_arrow_type(record))

    @arrow_udf(record)
    def measure_batch(probes: pa.Array, others: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(probes, others):
            edges = build_edges(probes[part]), build_edges(others[part])
            columns = [
                column for measure in measures for column in measure.take(*edges)
            ]
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            parts.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(parts)

    # Marked so, the function is not run a second time for a filter on its result.
    return measure_batch.asNondeterministic()(probe_xyt, other_xyt)


def measure_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    *measures: Measure,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add measures to distinct ``pairs``, whose first two columns name two of the ``texts``.

    The first column of ``texts`` is their key. A pair that names any other is left out.
    """
    ids, texts = pairs.columns[:2], texts.select(texts.columns[0], "xyt")
    both = {key: texts.toDF(key, f"{key}_xyt") for key in ids}
    joined = look_up(
        repartition_for_parallelism(pairs, *ids), both, sample_from=sample_from or pairs
    )
    found = compute_measures(*(f"{key}_xyt" for key in ids), *measures)
    return joined.withColumn("_found", found).select(*pairs.columns, "_found.*")


def measure_claims(
    requests: DataFrame, templates: DataFrame, *measures: Measure
) -> DataFrame:
    """The distinct pairs of stored templates that requests name, with the given measures."""
    claims = requests.select(CLAIM_COLUMNS)
    return measure_pairs(claims.distinct(), templates, *measures, sample_from=claims)


def with_ground_truth(
    claims: DataFrame, templates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add whether each distinct claim is ``genuine``; null if either print has no label."""
    fingers = look_up(templates, {"image_id": labels}, split_by="template_id")
    fingers = stage(fingers.select("template_id", "finger_id"))
    both = {
        key: fingers.toDF(key, name)
        for key, name in zip(CLAIM_COLUMNS, ("shown", "claimed"))
    }
    genuine = (col("shown") == col("claimed")).alias("genuine")
    return look_up(claims, both, "left").select(*claims.columns, genuine)


def verify_claims(
    requests: DataFrame, templates: DataFrame, accept_score: int
) -> DataFrame:
    """Each distinct request with its ``score`` and ``decision``: accept, reject or unknown.

    A pair that is requested again and again is scored once.
    """
    keyed = requests.withColumn("pair", pair_key(*CLAIM_COLUMNS))
    scores = measure_claims(requests, templates, SCORE).select(
        pair_key(*CLAIM_COLUMNS), "score"
    )
    lookup = {"pair": scores.toDF("pair", "score")}
    scored = look_up(
        keyed.distinct(), lookup, "left", "request_id", sample_from=keyed
    ).drop("pair")
    decision = (
        when(isnull("score"), "unknown")
        .when(col("score") >= accept_score, "accept")
        .otherwise("reject")
    )
    return scored.withColumn("decision", decision)
