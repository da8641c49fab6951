"""Every job that can be expressed in plain SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from ridgemill import settings
from ridgemill.jobs import JOBS, INPUT_TABLE_TOPICS
from ridgemill.plans import (
    audits_sql,
    cells_sql,
    evaluation_sql,
    groups_sql,
    intake_sql,
    matching_sql,
    records_sql,
    scores_sql,
    search_sql,
    templates_sql,
    upkeep_sql,
    upserts_sql,
    workflow_sql,
)
from ridgemill.streaming import images_sql, monitoring_sql, verification_sql
from tests.support import assert_same_rows, run_sql

SQL_MODULES = (
    audits_sql,
    cells_sql,
    evaluation_sql,
    groups_sql,
    intake_sql,
    matching_sql,
    records_sql,
    scores_sql,
    search_sql,
    templates_sql,
    upkeep_sql,
    upserts_sql,
    workflow_sql,
    images_sql,
    monitoring_sql,
    verification_sql,
)
STATEMENTS = {
    name.lower(): statement
    for module in SQL_MODULES
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}
ALL_JOBS = [job.__name__ for topic in INPUT_TABLE_TOPICS.values() for job in topic]
DATASETS = ["sample", "awkward", "empty"]

# Force tiling, hot-key sampling and shuffles even for the smallest tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    settings.BROADCAST_ROWS.key: 0,
    settings.BROADCAST_BYTES.key: 0,
    settings.SMALL_BYTES.key: 0,
    settings.TILE_PROBES.key: 9,
    settings.TILE_GALLERY.key: 4,
}
LONG_TEXT_JOBS = [
    "parse_minutiae",
    "render_clean_templates",
    "minutia_density_by_class",
    "match_probe_gallery",
]


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Yield a function that returns a test case's job result and data directory.

    Small jobs leave most cores idle, so the selected cases run concurrently.
    """
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, str(value))
    job_args = {
        name: (spark, request.getfixturevalue(f"{name}_dir")) for name in DATASETS
    }
    job_args["long"] = spark, request.getfixturevalue("long_dir")
    job_args["as_if_large"] = large_scale_session, request.getfixturevalue(
        "awkward_dir"
    )

    def run_job(job_name: str, dataset: str):
        return JOBS[job_name](*job_args[dataset]).toArrow()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    futures = {case: pool.submit(run_job, *case) for case in cases}
    yield lambda *case: (futures[case].result(), job_args[case[1]][1])
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(DATASETS, STATEMENTS),
        *product(["long"], LONG_TEXT_JOBS),
    ],
)
def test_job_matches_reference_sql(result_of, name, tables):
    actual, data_dir = result_of(name, tables)
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in ALL_JOBS if name not in STATEMENTS])
def test_job_without_reference_sql_handles_empty_tables(result_of, name, tables):
    actual, _ = result_of(name, tables)
    assert len(actual) == {"resume_stopped_run": 12, "evaluate_extraction": 2}.get(
        name, 0
    )
