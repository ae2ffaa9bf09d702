"""CLI: ``storefolio JOB INPUT_DIR [options]``. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from storefolio.plans.access import jobs as access
from storefolio.plans.ingest import jobs as ingest
from storefolio.plans.landing import jobs as landing
from storefolio.plans.learning import jobs as learning
from storefolio.plans.monitoring import jobs as monitoring
from storefolio.plans.questions import jobs as questions
from storefolio.plans.reports import jobs as reports
from storefolio.plans.search import jobs as search
from storefolio.plans.structured import jobs as structured
from storefolio.plans.views import sql
from storefolio.session import build_session
from storefolio.streaming import refresh
from storefolio.streaming.access import follow_access_changes, refresh_permissions
from storefolio.streaming.intake import folder_to_search, live_add, stream_documents
from storefolio.streaming.landing import incremental_classify, incremental_extract
from storefolio.streaming.sinks import await_all

BATCH_MODULES = (
    ingest,
    landing,
    structured,
    reports,
    monitoring,
    access,
    search,
    learning,
    questions,
)
STREAMS = (
    stream_documents,
    live_add,
    folder_to_search,
    incremental_classify,
    incremental_extract,
    refresh.refresh_tables,
    refresh.refresh_search_index,
    refresh.refresh_chunk_index,
    refresh.stream_store_risk,
    refresh_permissions,
    follow_access_changes,
)

# argparse settings for each supported parameter type. Parameters of other types are only available from Python.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def collect_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    return collect_jobs(*BATCH_MODULES) | {job.__name__: job for job in (sql, *STREAMS)}


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job. ``jobs`` defaults to all jobs."""
    parser = argparse.ArgumentParser(
        prog="storefolio", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation not in OPTION_TYPES:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                type_kwargs = OPTION_TYPES[parameter.annotation]
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **type_kwargs
                )
        if job in STREAMS:
            once_help = "process what has arrived, then stop"
            subparser.add_argument(
                "--once",
                dest="interval",
                action="store_const",
                const=None,
                help=once_help,
            )
        else:
            subparser.add_argument(
                "--result-dir",
                help="write the whole result to this new folder instead of showing it",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir", None)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("storefolio").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if not isinstance(result, DataFrame):
        await_all(result)
    elif result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=80)
