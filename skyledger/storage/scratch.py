"""Scratch storage that is shared by all executors and survives executor loss."""

from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@cache
def _local_folder() -> TemporaryDirectory:
    """Return a per-process temporary directory, which Python removes at exit."""
    return TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors of the cluster share"
        )
    return _local_folder().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir`. Only a local session may leave that setting out."""
    return f"{_shared_folder(spark)}/skyledger-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to scratch storage and read them back, so they are computed only once.

    Like a checkpoint, the result survives executor loss, but Parquet takes a fraction of the
    space, supports column pruning and gives the optimizer accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
