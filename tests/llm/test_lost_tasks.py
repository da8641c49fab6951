"""The jobs that write their own files give the same rows when tasks die as they write."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from ridgemill.llm import jobs
from ridgemill.llm.kernels.files import NewFile
from ridgemill.session import build_session
from tests.support import assert_same_rows, to_sorted_tuples

WRITER_JOBS = (jobs.tokenize_documents, jobs.archive_pages, jobs.score_with_ngrams)


def _run_with_crashes(data_dir: str, out_dir: str) -> list[list[tuple]]:
    """Run in a session that retries, where each first attempt dies as it publishes a file."""
    publish = NewFile.publish

    def publish_or_die(file: NewFile, name: str) -> str:
        task = TaskContext.get()
        if task.attemptNumber():
            return publish(file, name)
        if task.partitionId() % 2:
            publish(file, name)
        os._exit(1)

    NewFile.publish = publish_or_die
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("lost tasks", "local[2,2]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return [
            to_sorted_tuples(job(spark, data_dir, f"{out_dir}/{job.__name__}"))
            for job in WRITER_JOBS
        ]


def test_files_of_dead_attempts_change_no_result(spark, sample_dir, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as other_process:
        disturbed = other_process.submit(_run_with_crashes, sample_dir, str(tmp_path))
        undisturbed = [to_sorted_tuples(job(spark, sample_dir)) for job in WRITER_JOBS]
    for job, found, expected in zip(WRITER_JOBS, disturbed.result(), undisturbed):
        assert list((tmp_path / job.__name__).rglob("*.open"))
        assert_same_rows(found, expected)
