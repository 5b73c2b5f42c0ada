"""Folder utilities for any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tapeline.session import get_shared_folder


class Folder:
    """Path wrapper for file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """List child file and folder names, or return an empty list if the folder is missing."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        statuses = fs.listStatus(path)
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the listing as one string, "{folder/a,folder/b}", to avoid a Py4J call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        return sorted(f",{listing[1:-1]}".split(f",{self.uri()}/")[1:])

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._locate()
        return fs.isFile(path)

    def create(self) -> Self:
        fs, path = self._locate()
        if not fs.mkdirs(path):
            raise OSError(f"Cannot create {self.path}")
        return self

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        fs, path = (self / name)._locate()
        stream = fs.create(path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        fs, path = (self / name)._locate()
        fs.setTimes(path, epoch_millis, -1)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _locate(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A uniquely named folder created by this process. Only these can be moved or deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def move_to(self, target: Folder) -> None:
        """Rename the folder atomically. Raises ``FileExistsError`` if the target exists."""
        self._rename(self, target)
        self.path = target.path

    def move_inside(self, old_name: str, new_name: str) -> None:
        self._rename(self / old_name, self / new_name)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the folder, or only its child ``name`` if given."""
        fs, path = (self / name if name else self)._locate()
        if not fs.delete(path, True) and fs.exists(path):
            raise OSError(f"Cannot remove {path.toString()}")

    def _rename(self, source: Folder, target: Folder) -> None:
        # FileSystem.rename would move the folder *into* an existing target; FileContext raises.
        fs, new_path = target._locate()
        context = self._java("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        no_options = self.spark.sparkContext._gateway.new_array(
            self._java("org.apache.hadoop.fs.Options$Rename"), 0
        )
        try:
            context.rename(source._locate()[1], new_path, no_options)
        except Exception as error:
            if fs.exists(new_path):
                raise FileExistsError(target.path) from error
            raise


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty scratch folder on the cluster's shared storage."""
    return ManagedFolder(Folder(spark, get_shared_folder(spark)), prefix)


@contextmanager
def set_aside(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet on shared storage for reuse within a ``with`` block.

    Unlike caching, this lets Spark coalesce small shuffle partitions. Unlike checkpointing, it
    leaves no files behind after each micro-batch.
    """
    folder = create_scratch_folder(rows.sparkSession, "batch")
    try:
        rows.write.parquet(folder.path, mode="append", partitionBy=partition_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()
