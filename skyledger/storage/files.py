"""File operations for table storage on any file system that Spark supports."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it is independent of the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def build_glob(folder: str, names: Iterable[str]) -> str:
    """Build a glob that matches exactly the given entries in a folder."""
    return folder + "/{" + ",".join(names) + "}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, skipping those Spark treats as hidden, or an empty list if it is missing."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a text file. Raise `FileExistsError` if it already exists."""
    file_system, temp_path = _get_filesystem_and_path(
        spark, f"{folder}/_draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    _, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name} was created by another job")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist; its parent is created if needed."""
    (file_system, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"{source} could not be renamed to {target}")


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of Spark output files in a folder from `old` to `new` to match their format."""
    for name in list_names(spark, folder):
        if name.endswith(old):
            move(spark, f"{folder}/{name}", f"{folder}/{name.removesuffix(old)}{new}")


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary path hidden from readers of `parent`. Anything left there is deleted on exit."""
    temp_path = f"{parent}/_draft-{uuid4().hex}"
    try:
        yield temp_path
    finally:
        file_system, hadoop_path = _get_filesystem_and_path(spark, temp_path)
        file_system.delete(hadoop_path, True)
