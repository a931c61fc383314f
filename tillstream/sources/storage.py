"""File and directory operations on any Hadoop file system available to the Spark session."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# The placeholder that Spark uses for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PATH_CLASS = "org.apache.hadoop.fs.Path"
# Commit marker that records the number of other files in a published directory.
_MARKER = "_PUBLISHED"


class StoredFile(NamedTuple):
    """A data file, identified by its relative path (``name``) and its fully qualified ``uri``."""

    name: str
    uri: str
    size: int
    modified_millis: int


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    fs, _ = _resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_data_files(spark: SparkSession, folder: str) -> Iterator[StoredFile]:
    """Lazily list the files under ``folder`` recursively, skipping hidden paths as Spark does."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.isDirectory(hadoop_path) else ():
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            nested_files = list_data_files(spark, f"{folder}/{name}")
            yield from (
                file._replace(name=f"{name}/{file.name}") for file in nested_files
            )
        else:
            uri = status.getPath().toUri().toString()
            yield StoredFile(name, uri, status.getLen(), status.getModificationTime())


def move(spark: SparkSession, path: str, target: str) -> str:
    """Rename a file or directory to ``target``, which must not exist, and return its new URI."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, path)[1], target_path
    ):
        raise OSError(f"could not publish {target}; is another run writing to it?")
    return fs.makeQualified(target_path).toUri().toString()


def read_metadata(spark: SparkSession, path: str) -> str:
    """Read a text file written by :func:`write_note`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, unless it already exists."""
    if exists(spark, path):
        return
    with _staging_dir(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether :func:`write_once` has fully committed this directory."""
    marker = f"{path}/{_MARKER}"
    return exists(spark, marker) and _count_files(spark, path) > int(
        read_metadata(spark, marker)
    )


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as Parquet unless ``path`` is published, and return whether it was written.

    Data is written to a staging directory and then renamed. Object stores rename file by file, so
    a commit marker distinguishes complete output from partial output. Partial output is moved to a
    hidden path and replaced.
    """
    spark = df.sparkSession
    if is_published(spark, path):
        return False
    with _staging_dir(spark, path) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
        write_note(
            spark, f"{staging_path}/{_MARKER}", str(_count_files(spark, staging_path))
        )
        if exists(spark, path) and not is_published(spark, path):
            move(spark, path, _hidden_sibling_path(path, "unfinished"))
    return True


class NumberedDirWriter:
    """Writes numbered directories with :func:`write_once` and can delete the ones it created."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: dict[int, str] = {}

    def write(
        self, number: int, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        if write_once(df, path, partition_by):
            self._made[number] = path

    def remove_before(self, number: int) -> None:
        for dir_number in list(self._made):
            if dir_number < number:
                _delete_dir(self._spark, self._made.pop(dir_number))


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/_scratch-{uuid.uuid4().hex}"
    make_dir(spark, path)
    try:
        yield path
    finally:
        _delete_dir(spark, path)


def _delete_dir(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


@contextmanager
def _staging_dir(spark: SparkSession, path: str) -> Iterator[str]:
    staging_path = _hidden_sibling_path(path, "staged")
    yield staging_path
    move(spark, staging_path, path)


def _hidden_sibling_path(path: str, kind: str) -> str:
    # Spark's readers skip names that start with an underscore.
    return f"{path.rpartition('/')[0]}/_{kind}-{uuid.uuid4().hex}"


def _count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
