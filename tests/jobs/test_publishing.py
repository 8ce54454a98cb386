"""Tests for running jobs and publishing their output, from Python and from the CLI."""

import inspect
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercastat import cli, session
from mercastat.jobs import RESULT, all_jobs
from mercastat.operators.frames import collect_bounded
from mercastat.sources.output import JobOutput
from tests.jobs.runs import parametrize_jobs

PUBLISHES_PATTERN = re.compile(r"Also\s+publishes(.*)", re.DOTALL)
TABLE_JOBS = [
    job
    for job in all_jobs().values()
    if "data_dir" in inspect.signature(job).parameters
]

# The sample dataset is too small for any holiday effect to reach the 50-order threshold.
MAY_BE_EMPTY = {"strong_holidays"}


def assert_finite(table: pa.Table) -> None:
    for column in table.columns:
        assert (
            not pa.types.is_floating(column.type)
            or pc.all(pc.is_finite(column), min_count=0).as_py()
        )


@parametrize_jobs(
    *(job for job in TABLE_JOBS if PUBLISHES_PATTERN.search(job.__doc__)), on=["sample"]
)
def test_job_publishes_documented_tables(run, job):
    documented = re.findall(
        r"``([a-z_0-9]+)``", PUBLISHES_PATTERN.search(job.__doc__).group(1)
    )
    published = {path.name for path in Path(run.output.folder).glob("[a-z]*")}
    assert published >= {RESULT, *documented}
    for name in published - {"model"}:
        table = pq.read_table(run.output.path(name))
        assert len(table) > 0 or name in MAY_BE_EMPTY, name
        assert_finite(table)


@parametrize_jobs(*TABLE_JOBS, on=["empty", "uniform"])
def test_job_handles_empty_and_zero_variance_input(run):
    assert not any(pa.types.is_null(field.type) for field in run.table.schema)
    assert_finite(run.table)


def test_write_overwrites_table_only_on_success(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("not ours")
    output.write("numbers", spark.range(5))
    output.write("numbers", output.read("numbers").filter("id < 2"))
    with pytest.raises(Exception, match="simulated failure"):
        output.write(
            "numbers",
            spark.range(3).filter(F.raise_error("simulated failure").isNull()),
        )
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 2
    assert (
        spark.read.parquet(
            *map(str, (tmp_path / "_replaced" / "numbers").iterdir())
        ).count()
        == 5
    )
    assert (tmp_path / "notes.txt").exists()


def test_cli_runs_job(spark, sample, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        [
            "monthly_revenue_growth",
            "--data",
            sample.dir,
            "--output",
            str(tmp_path),
            "--show",
            "3",
        ]
    )
    assert "rolling_mean" in capsys.readouterr().out
    assert len(pq.read_table(tmp_path / "monthly_revenue_growth" / RESULT)) == 20
    assert all(name in cli.build_parser().format_help() for name in all_jobs())


def test_checkpoint_dir_uses_config_and_rejects_local_fallback_on_cluster(spark):
    assert spark.conf.get(session.CHECKPOINT_SETTING) in session.get_checkpoint_dir(
        spark
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session._create_temp_dir("yarn")


def test_collect_bounded_raises_when_row_limit_exceeded(spark):
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_bounded(spark.range(4), 3)
