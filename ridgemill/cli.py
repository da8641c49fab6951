"""Command-line interface: ``ridgemill JOB DATA_DIR [options]``, with job parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from ridgemill.jobs import TOPICS
from ridgemill.session import build_session
from ridgemill.sources.workspace import scratch_scope

Topics = Mapping[str, Sequence[Callable]]

# argparse settings by type annotation. Parameters of other types require the Python API.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "*"},
}


def _format_job_list(topics: Topics) -> str:
    lines = []
    for topic, jobs in topics.items():
        lines += ["", f"{topic}:"]
        lines += [
            f"  {job.__name__:<33}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if kwargs is None:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name, **kwargs)
        else:
            option = "--" + name.replace("_", "-")
            parser.add_argument(
                option, default=parameter.default, help="[%(default)s]", **kwargs
            )


def build_parser(topics: Topics = TOPICS) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    job_list = _format_job_list(topics)
    parser = argparse.ArgumentParser(
        "ridgemill", epilog=job_list, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in chain(*topics.values()):
        subparser = subparsers.add_parser(
            job.__name__, description=inspect.getdoc(job), formatter_class=formatter
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(argv: Sequence[str] | None = None, topics: Topics = TOPICS) -> None:
    options = vars(build_parser(topics).parse_args(argv))
    job, save_path, num_rows = (options.pop(key) for key in ("job", "save", "show"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ridgemill").setLevel(logging.INFO)

    spark = build_session(f"ridgemill {job.__name__}")
    with scratch_scope(spark):
        result = job(spark, **options)
        if save_path:
            result.write.parquet(save_path)
            result = spark.read.parquet(save_path)
        result.show(num_rows, truncate=60)
