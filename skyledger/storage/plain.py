"""Unversioned output folders that any tool can read without this library's table metadata.

Files are written to a hidden temporary folder and renamed into place, so an interrupted job never exposes partial
files or duplicate copies to readers. Output from earlier runs is never deleted.
"""

from uuid import uuid4

from pyspark.sql import DataFrame

from skyledger.storage import files

# Sibling folder that holds the previous contents of overwritten folders.
BACKUP_FOLDER = "_replaced"

_MARKER_FILE = "_SKYLEDGER"


def overwrite_folder(
    rows: DataFrame,
    location: str,
    name: str,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite `<location>/<name>` with `rows`. Raise if the folder exists but was not written by this library.

    `options` are passed to the DataFrameWriter.
    """
    spark = rows.sparkSession
    target = f"{location}/{name}"
    if (target_exists := files.exists(spark, target)) and not files.exists(
        spark, f"{target}/{_MARKER_FILE}"
    ):
        raise FileExistsError(
            f"{target} was not written by this library; choose another location"
        )
    with files.draft_folder(spark, location) as temp_path:
        rows.write.format(file_format).options(ignoreNullFields=False, **options).save(
            temp_path
        )
        files.create_text(spark, temp_path, _MARKER_FILE, "")
        if target_exists:
            files.move(
                spark, target, f"{location}/{BACKUP_FOLDER}/{name}-{uuid4().hex}"
            )
        files.move(spark, temp_path, target)


def append_to_folder(rows: DataFrame, folder: str, partition_column: str) -> None:
    """Append `rows` as Parquet to a folder partitioned by `partition_column`.

    The append is not atomic: an interrupted job may have added only some of the files.
    """
    spark = rows.sparkSession
    with files.draft_folder(
        spark, files.qualify_path(spark, folder).rpartition("/")[0]
    ) as temp_path:
        rows.write.partitionBy(partition_column).parquet(temp_path)
        for partition in files.list_names(spark, temp_path):
            for file in files.list_names(spark, f"{temp_path}/{partition}"):
                files.move(
                    spark,
                    f"{temp_path}/{partition}/{file}",
                    f"{folder}/{partition}/{file}",
                )
