"""Directory operations on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class HadoopFileSystem:
    """A wrapper around Hadoop's ``FileSystem`` for one root directory, using string paths."""

    def __init__(self, spark: SparkSession, root: str):
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = hadoop.Path
        self._paths_of = hadoop.FileUtil.stat2Paths
        self._as_sequence = (
            spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
        )
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._files.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def children(self, directory: str, prefix: str) -> list[str]:
        """Return the sorted paths in a directory whose names start with ``prefix``."""
        if not self.exists(directory):
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of three per path.
        paths = self._as_sequence(
            self._paths_of(self._files.listStatus(self._path(directory)))
        )
        names = (
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        )
        return [
            f"{directory}/{name}" for name in sorted(names) if name.startswith(prefix)
        ]

    def make(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Rename a directory, failing if the target already exists."""
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path):
            raise FileExistsError(f"another job has published {target}")
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream the Parquet files under a path as they arrive, recursively if ``nested`` is set."""
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=nested)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(path)
