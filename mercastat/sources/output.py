"""Output directory for the tables a job publishes."""

import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercastat.session import scratch_path


class JobOutput:
    """Named Parquet tables under one directory, on any file system that Spark can write to.

    Each table is written to a staging path and renamed once complete, so a failed run leaves the old version intact.
    Replaced versions are archived under ``_replaced``; cleanup is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._interim: dict[str, set[str]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "JobOutput":
        """Create an output in the session's shared scratch directory, for jobs that write but have no output path."""
        return cls(spark, scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the table has been published."""
        return self._file_system().exists(self._hadoop_path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published table."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Publish ``df`` as ``name``, replacing any previous version."""
        self.publish(name, df.write.partitionBy(*partition_by).parquet)

    def write_interim(self, name: str, df: DataFrame) -> None:
        """Publish a table like :meth:`write`, but don't archive this version if the same run overwrites it."""
        self.write(name, df)
        self._interim[name] = self._file_names(name)

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Publish any artifact that ``write_fn`` can write to a new path, such as a fitted model."""
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"_staging/{version}"
        write_fn(self.path(staging_dir))
        if self._is_own_interim(name):
            self._file_system().delete(self._hadoop_path(name), True)
        elif self.exists(name):
            self._move(name, f"_replaced/{name}/{version}")
        self._move(staging_dir, name)

    def _is_own_interim(self, name: str) -> bool:
        """Return whether the table is this run's last interim write, by comparing Spark's unique part file names."""
        return (
            name in self._interim
            and self.exists(name)
            and self._file_names(name) == self._interim[name]
        )

    def _file_names(self, name: str) -> set[str]:
        return {
            status.getPath().getName()
            for status in self._file_system().listStatus(self._hadoop_path(name))
        }

    def _move(self, source: str, target: str) -> None:
        file_system = self._file_system()
        file_system.mkdirs(self._hadoop_path(target).getParent())
        if not file_system.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"could not move {self.path(source)} to {self.path(target)}")

    def _hadoop_path(self, name: str) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def _file_system(self) -> JavaObject:
        return self._hadoop_path("").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
