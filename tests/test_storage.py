"""Test that table writes are atomic and never modify source files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.operators.ranking import add_row_numbers
from skyledger.storage.corrected import MergeOnReadTable
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.storage.table import MAX_FOLDERS, MissingTableError
from skyledger.storage.warehouse import Warehouse
from tests.support.results import assert_rows, collect_values
from tests.support.stops import fail_before_commit


@pytest.fixture
def table(warehouse):
    return warehouse.table("bronze", "numbers")


def read_and_verify_ids(table) -> list[int]:
    """Return the table's sorted IDs, asserting that file and catalog reads match."""
    ids = sorted(collect_values(table.read(), "id"))
    assert ids == sorted(collect_values(table.spark.table(table.catalog_name), "id"))
    return ids


def test_read_raises_for_missing_table(table):
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert read_and_verify_ids(table) == [5, 6]
    assert sorted(collect_values(snapshot_df, "id")) == [0, 1]


def test_failed_and_interrupted_writes_leave_table_unchanged(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('lost')) AS id")
        )
    with fail_before_commit("numbers"), pytest.raises(InterruptedError):
        table.append(spark.range(5, 7))
    assert read_and_verify_ids(table) == [0, 1]


def test_task_retries_do_not_duplicate_rows_or_change_row_numbers(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost by the test")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    numbered_df = add_row_numbers(
        inject_task_failures(spark.range(30_000, numPartitions=2).toDF("source")),
        ["-source"],
        "id",
    )
    table.replace(inject_task_failures(numbered_df))
    assert read_and_verify_ids(table) == list(range(1, 30_001))
    assert table.read().filter("id + source != 30000").isEmpty()


def test_writes_with_same_token_are_idempotent(spark, table):
    for _ in range(2):
        table.replace(spark.range(1), token="first")
    for _ in range(2):
        table.append(spark.range(1, 3), token="second")
    assert read_and_verify_ids(table) == [0, 1, 2]
    assert table.version().number == 2


def test_empty_input_replaces_table_only_if_allowed(spark, table):
    table.replace(spark.range(2))
    table.replace(spark.range(0), unless_empty=True)
    assert read_and_verify_ids(table) == [0, 1]
    table.replace(spark.range(0), year=F.col("id"))
    assert read_and_verify_ids(table) == []


def test_replace_years_does_not_rewrite_other_partitions(spark, table):
    table.replace(spark.range(2019, 2022), year=F.col("id"))
    path_2019, path_2020, path_2021 = table.paths()
    assert collect_values(table.read([2020]), "id") == [2020]
    table.replace_years(spark.range(2022, 2023), [2020, 2022], year=F.col("id"))
    assert read_and_verify_ids(table) == [2019, 2021, 2022]
    assert {path_2019, path_2021} < set(table.paths())
    assert table.obsolete_paths() == [path_2020]


def test_compaction_limits_folder_count_and_skips_large_folder(spark, table):
    table.replace(spark.range(-200_000, 0), year=F.lit(2020))
    (large_folder,) = table.paths()
    for row_id in range(20):
        table.append(
            spark.range(row_id, row_id + 1, numPartitions=1),
            year=F.lit(2020),
            token=f"row {row_id}",
        )
        table.compact("id")
        assert len(table.paths()) <= MAX_FOLDERS and table.holds(f"row {row_id}")
    assert large_folder in table.paths() and read_and_verify_ids(table) == list(
        range(-200_000, 20)
    )


def test_reads_latest_upsert_per_key_before_during_and_after_compaction(
    spark, warehouse
):
    def create_df(*values):
        return spark.sql(
            f"SELECT year, string(key), value FROM VALUES {', '.join(values)} AS given (year, key, value)"
        )

    table = MergeOnReadTable(warehouse, "latest", "values", ("year", "key"), "year")
    table.put(create_df("(2020, 'a', 1)", "(2021, NULL, 2)", "(2021, 'b', 3)"))
    unchanged_path, _ = table.base.paths()
    table.put(create_df("(2021, NULL, 4)", "(2022, 'a', 5)"))
    table.put(create_df("(2021, NULL, 6)", "(2021, NULL, 7)"))
    expected = [
        (2020, "a", 1),
        (2021, "b", 3),
        (2022, "a", 5),
        (2021, None, 6),
        (2021, None, 7),
    ]
    assert_rows(table.read(), expected)
    with fail_before_commit("values_corrections"), pytest.raises(InterruptedError):
        table.fold()
    assert_rows(table.read(), expected)
    table.fold()
    assert_rows(warehouse.read("latest", "values"), expected)
    assert table.corrections.read().isEmpty() and unchanged_path in table.base.paths()


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(2).selectExpr("string(id) AS id"))


def test_external_files_are_read_but_never_modified(spark, table, tmp_path):
    source_dir = tmp_path / "source"
    spark.range(2).write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table.adopt(spark.range(0).schema, str(source_dir))
    table.append(spark.range(2, 3))
    assert read_and_verify_ids(table) == [0, 1, 2]
    table.replace(spark.range(9, 10))
    assert read_and_verify_ids(table) == [9]
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents


def test_warehouse_path_can_contain_spaces(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "our warehouse"), "spaced_").table(
        "bronze", "numbers"
    )
    table.replace(spark.range(1))
    table.replace(spark.range(2))
    assert read_and_verify_ids(table) == [0, 1]
    table.append(spark.range(2, 3))
    assert read_and_verify_ids(table) == [0, 1, 2]


def test_replace_does_not_overwrite_managed_table(spark, warehouse):
    spark.sql(f"CREATE SCHEMA {warehouse.schema('gold')}")
    spark.range(3).write.saveAsTable(warehouse.sql_name("gold", "theirs"))
    with pytest.raises(ValueError, match="managed table"):
        warehouse.table("gold", "theirs").replace(spark.range(1))
    assert warehouse.read("gold", "theirs").count() == 3


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert Path(scratch_path(session, "rows")).is_relative_to(tmp_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "rows")


def test_materialized_rows_are_computed_once(spark):
    df = materialize(spark.range(3).selectExpr("string(now()) AS moment"))
    assert collect_values(df, "moment") == collect_values(df.select("*"), "moment")
