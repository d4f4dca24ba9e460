"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the session's Hadoop configuration. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def locate(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, hadoop_path = self.locate()
        return fs.exists(hadoop_path)

    def is_same_as(self, other: Folder) -> bool:
        """Return whether both folders have the same fully qualified path."""
        self_path, other_path = (
            fs.makeQualified(p) for fs, p in (self.locate(), other.locate())
        )
        return self_path.equals(other_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        fs, hadoop_path = self.locate()
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def count_files(self) -> int:
        """Return the number of non-hidden entries, or 0 if the path is a file or is missing."""
        fs, hadoop_path = self.locate()
        return len(self.names()) if fs.isDirectory(hadoop_path) else 0

    def finished_names(self) -> list[str]:
        """Return the sorted names of subfolders that contain a ``_SUCCESS`` marker."""
        fs, marker_glob = (self / "*/_SUCCESS").locate()
        markers = fs.globStatus(marker_glob) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Create this folder and write ``df`` as Parquet, adding the ``_SUCCESS`` marker last."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.partitionBy(*partition_by).parquet(self.path)

    def create(self) -> None:
        """Create this folder and its parents if they do not exist."""
        fs, hadoop_path = self.locate()
        fs.mkdirs(hadoop_path)

    def move_to(self, target: Folder) -> None:
        """Move this folder to ``target``. Raise ``FileExistsError`` if the target exists."""
        fs, source_path = self.locate()
        _, target_path = target.locate()
        if fs.exists(target_path):
            raise FileExistsError(target.path)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")
