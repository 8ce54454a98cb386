"""Helpers for parametrizing tests by job and inspecting job results."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pytest

from mercastat.jobs import Job
from mercastat.sources.output import JobOutput


@dataclass(frozen=True)
class Run:
    """A job's result table and, for runs on the sample dataset, its output directory."""

    table: pa.Table
    output: JobOutput | None = None

    def rows(self, *sort_cols: str) -> pd.DataFrame:
        """Return the result table, sorted by the given columns."""
        return self.table.to_pandas().sort_values(list(sort_cols), ignore_index=True)

    def published(self, name: str, *sort_cols: str) -> pd.DataFrame:
        """Read an auxiliary output table, sorted by the given columns."""
        return pd.read_parquet(self.output.path(name)).sort_values(
            list(sort_cols), ignore_index=True
        )


def parametrize_jobs(*jobs: Job, on: Sequence[str] = ("sample", "hostile")) -> Callable:
    """Parametrize a test over jobs and datasets, exposed through the ``run`` and ``data`` fixtures."""
    cases = [
        pytest.param(job, dataset, id=f"{job.__name__}-{dataset}")
        for job in jobs
        for dataset in on
    ]
    return pytest.mark.parametrize("job, data", cases, indirect=["data"])
