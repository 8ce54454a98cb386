"""Ready-made analyses of the marketplace tables, grouped by topic.

A job is a function that takes a Spark session and a data directory and returns a DataFrame. Many jobs also accept an
optional :class:`~mercastat.sources.output.JobOutput` for writing supporting tables, such as chart data. Jobs that can
be expressed in SQL have a ``<job name>.sql`` reference query in the same package. It is written for DuckDB,
independently of the Spark code, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from mercastat.sources.output import JobOutput

Job = Callable[..., DataFrame]

RESULT = "result"

_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI subcommand of the same name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, ordered by module."""
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))


def run_job(
    function: Job, spark: SparkSession, data_dir: str, output_dir: str
) -> JobOutput:
    """Run a job and write its ``RESULT`` and supporting tables to ``output_dir/<job name>``."""
    output = JobOutput(spark, f"{output_dir}/{function.__name__}")
    job_kwargs = (
        {"output": output} if "output" in inspect.signature(function).parameters else {}
    )
    output.write(RESULT, function(spark, data_dir, **job_kwargs))
    return output


def sql_definition(function: Job) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
