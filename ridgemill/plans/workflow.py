"""End-to-end analysis pipeline: load, extract, draw (sample groups), match and report."""

import hashlib
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, lit

from ridgemill.operators.extraction import POINT_LIST, Extractor, reliable_only
from ridgemill.operators.matching import (
    EDGE_SCORE,
    STRICT_OVERLAY,
    Scorer,
    as_comparer,
    filter_to_groups,
)
from ridgemill.operators.ranking import top_rows
from ridgemill.operators.tiling import Comparer, split_sides
from ridgemill.plans.extraction import write_templates
from ridgemill.plans.groups import (
    GALLERY,
    GALLERY_FRACTION,
    PROBE,
    PROBE_FRACTION,
    build_group_fractions,
    write_groups,
)
from ridgemill.plans.intake import load_folder, load_images
from ridgemill.plans.matching import read_point_lists, write_scores
from ridgemill.plans.reports import report_matches
from ridgemill.sources.folders import MANIFEST_EXTENSION
from ridgemill.sources.workspace import Workspace, scratch_scope

log = logging.getLogger(__name__)

# Maps each stage to its output table, in execution order.
STAGES = {
    "load": "images",
    "extract": "templates",
    "draw": "group_members",
    "match": "scores",
}


def _plugin_id(plugin: Extractor | Comparer) -> str:
    return plugin.name or hashlib.sha256(cloudpickle.dumps(vars(plugin))).hexdigest()


@dataclass(frozen=True)
class AnalysisPipeline:
    """Four stages that share an output directory and exchange data only through their tables."""

    workspace: Workspace
    data_dir: str
    fractions: Mapping[str, float]
    extractor: Extractor = POINT_LIST
    comparer: Comparer = EDGE_SCORE

    def output(self, stage: str) -> DataFrame:
        return self.workspace.table(STAGES[stage]).read()

    def is_finished(self, stage: str) -> bool:
        return self._mark(stage) in self.workspace.markers("_finished")

    def run(
        self,
        stages: Sequence[str],
        before_marking: Callable[[str], None] = lambda stage: None,
    ) -> Iterator[tuple[str, str]]:
        """Run any unfinished ``stages``, yielding each stage with 'ran' or 'skipped'."""
        stage_fns = dict(
            zip(STAGES, (self._load, self._extract, self._draw, self._match))
        )
        for stage in stages:
            if self.is_finished(stage):
                yield stage, "skipped"
                continue
            with scratch_scope(self.workspace.spark):
                stage_fns[stage]()
            before_marking(stage)
            self.workspace.markers("_finished").mark(self._mark(stage))
            yield stage, "ran"

    def finish(self, stages: Sequence[str]) -> None:
        for name, outcome in self.run(stages):
            log.info("stage %s %s", name, outcome)

    def _mark(self, stage: str) -> str:
        """Return the name of the stage's completion marker.

        The name hashes the arguments and table generations of this stage and all upstream stages,
        so a change to any of them invalidates the marker.
        """
        source = str(self.data_dir)
        group_fractions = list(self.fractions.items())
        stage_args = (
            source,
            _plugin_id(self.extractor),
            group_fractions,
            _plugin_id(self.comparer),
        )
        tables = map(
            self.workspace.table, list(STAGES.values())[: list(STAGES).index(stage) + 1]
        )
        state = [
            (a, t.exists() and t.about()["generation"])
            for t, a in zip(tables, stage_args)
        ]
        return f"{stage}-{hashlib.sha256(repr(state).encode()).hexdigest()[:16]}"

    def _load(self) -> None:
        load = (
            load_folder
            if str(self.data_dir).endswith(MANIFEST_EXTENSION)
            else load_images
        )
        load(self.workspace.spark, self.data_dir, self.workspace.folder)

    def _extract(self) -> None:
        images = self.output("load").select("image_id", "png_path", "png")
        write_templates(self.workspace, images, self.extractor)

    def _draw(self) -> None:
        templates = self.output("extract").select("template_id", "image_id", "png_path")
        write_groups(self.workspace, templates, self.fractions, col("png_path"))

    def _match(self) -> None:
        templates = self.output("extract").select(
            "template_id", "image_id", col("png_path").alias("path"), "xyt"
        )
        sampled = filter_to_groups(self.output("draw"), templates, *self.fractions)
        write_scores(
            self.workspace, split_sides(sampled), list(self.fractions), self.comparer
        )


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
    probe_fraction: float = PROBE_FRACTION,
    gallery_fraction: float = GALLERY_FRACTION,
    top: int = 10,
    probe_name: str = PROBE,
    gallery_name: str = GALLERY,
    extractor: Extractor = POINT_LIST,
    scorer: Scorer | Comparer = EDGE_SCORE,
) -> DataFrame:
    """Run the pipeline from raw files to the top matches, skipping finished stages.

    ``data_dir`` is the directory of the intake tables, or the path of a checksum manifest in a
    delivery directory. A stage is marked finished only after its table is fully written, so an
    interrupted run resumes when restarted with the same ``out_dir``. If ``stage`` is given (load,
    extract, draw or match), only that stage runs and its table is returned instead of the report.
    A finished stage is rerun if its arguments, its table or an upstream table have changed.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; usage: --stage {'|'.join(STAGES)}")
    fractions = build_group_fractions(
        probe_name, probe_fraction, gallery_name, gallery_fraction
    )
    workspace = Workspace(spark, out_dir)
    pipeline = AnalysisPipeline(
        workspace, data_dir, fractions, extractor, as_comparer(scorer)
    )
    pipeline.finish([stage] if stage else STAGES)
    if stage:
        return pipeline.output(stage)
    scores = pipeline.output("match").select("probe_path", "gallery_path", "score")
    return top_rows(scores, [desc("score"), "probe_path", "gallery_path"], top)


def run_custom_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: Extractor = reliable_only(POINT_LIST, 60),
    scorer: Scorer | Comparer = STRICT_OVERLAY,
    probe_name: str = PROBE,
    probe_fraction: float = PROBE_FRACTION,
    gallery_name: str = GALLERY,
    gallery_fraction: float = GALLERY_FRACTION,
) -> DataFrame:
    """Run the pipeline with a custom extractor and scorer, and return all scores.

    Images that fail extraction are written to ``extraction_failures``. Pairs that fail scoring
    have the reason recorded in ``scores``. The defaults keep minutiae with a quality of at least
    60 and count those that coincide when the two fingerprints are overlaid.
    """
    fractions = build_group_fractions(
        probe_name, probe_fraction, gallery_name, gallery_fraction
    )
    workspace = Workspace(spark, out_dir)
    pipeline = AnalysisPipeline(
        workspace, data_dir, fractions, extractor, as_comparer(scorer)
    )
    pipeline.finish(STAGES)
    pair_cols = "probe_path", "gallery_path", "probe_id", "gallery_id"
    return pipeline.output("match").select(
        *pair_cols, "score", isnull("score").alias("failed")
    )


class _SimulatedInterruption(Exception):
    """Aborts an attempt between writing a stage's table and writing its completion marker."""


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_in: str = "extract",
) -> DataFrame:
    """Simulate failure recovery by interrupting the pipeline and then rerunning it twice.

    The first attempt aborts after ``stop_in`` writes its table but before it is marked finished.
    The attempts share only the output directory. Returns one row per attempt and stage, with the
    outcome and, if the stage was finished by then, the row count of its table.
    """
    folder = Workspace(spark, out_dir).folder
    fractions = {PROBE: PROBE_FRACTION, GALLERY: GALLERY_FRACTION}

    def run_attempt(attempt_no: int, stop_stage: str | None) -> Iterator[DataFrame]:
        def interrupt(stage: str) -> None:
            if stage == stop_stage:
                raise _SimulatedInterruption

        pipeline = AnalysisPipeline(Workspace(spark, folder), data_dir, fractions)
        outcomes = dict.fromkeys(STAGES, "not_reached")
        try:
            for stage, outcome in pipeline.run(STAGES, interrupt):
                outcomes[stage] = outcome
        except _SimulatedInterruption:
            outcomes[stop_stage] = "stopped"
        for stage, outcome in outcomes.items():
            if pipeline.is_finished(stage):
                count_df = pipeline.output(stage).agg(count("*"))
            else:
                count_df = spark.sql("SELECT CAST(NULL AS bigint)")
            yield count_df.select(lit(attempt_no), lit(stage), lit(outcome), "*")

    results = [*run_attempt(1, stop_in), *run_attempt(2, None), *run_attempt(3, None)]
    return reduce(DataFrame.union, results).toDF(
        "attempt", "stage", "outcome", "table_rows"
    )


def draw_match_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    probe_fraction: float = PROBE_FRACTION,
    gallery_fraction: float = GALLERY_FRACTION,
    top: int = 10,
) -> DataFrame:
    """Sample new groups from the stored templates, match them and report the top pairs.

    Pairs of templates from the same image are excluded, as they don't measure matcher accuracy.
    """
    workspace = Workspace(spark, out_dir)
    templates = read_point_lists(spark, data_dir)
    fractions = {PROBE: probe_fraction, GALLERY: gallery_fraction}
    members = write_groups(
        workspace, templates.drop("xyt"), fractions, col("template_id")
    )
    sides = split_sides(filter_to_groups(members, templates, PROBE, GALLERY))
    write_scores(workspace, sides, list(fractions), differing="image_id")
    return report_matches(spark, workspace.folder, top)
