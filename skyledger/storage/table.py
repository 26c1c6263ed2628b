"""Versioned tables with atomic overwrites and appends.

Spark's overwrite mode deletes the old files before the new ones exist, so an interrupted job loses the table.
Instead, each write goes to a new folder and is then committed by a numbered manifest in `_versions` that lists
the table's folders. Until that manifest exists, readers see the previous version. Nothing is
deleted, so a DataFrame keeps reading the snapshot it was created from.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.storage import catalog, files

YEAR_COLUMN = "data_year"
_YEAR_FOLDER = re.compile(rf"/{YEAR_COLUMN}=(-?\d+)$")

# Maximum number of folders a year can have before `compact` merges them.
MAX_FOLDERS = 8


class MissingTableError(LookupError):
    """Raised when the table has never been written."""


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot. Version 0 represents a table that does not exist yet.

    The table's own folders use relative paths so it can be moved; external folders use fully qualified paths.
    `built_from` records the versions of the upstream tables that its keys reference.
    """

    number: int = 0
    schema: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    token: str | None = None
    built_from: dict[str, int] = field(default_factory=dict)

    def holds(self, token: str | None) -> bool:
        return token is not None and token == self.token

    def folders_of(self, years: Collection[int] | None) -> list[str]:
        """Return the folders that may contain rows for `years`: matching partitions and unpartitioned folders."""
        if years is None:
            return self.folders
        return [
            folder
            for folder in self.folders
            if _parse_partition_year(folder) in (None, *years)
        ]


def _parse_partition_year(folder: str) -> int | None:
    return int(match[1]) if (match := _YEAR_FOLDER.search(folder)) else None


def _is_external_path(folder: str) -> bool:
    return ":/" in folder


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table stored in a folder. Set `catalog_name` to make it queryable from SQL.

    The write methods share two options. `year` is an expression that partitions the rows by year,
    so later jobs can read or rewrite individual years. `token` is an idempotency key: the table stores
    the latest token, and repeating that write is a no-op, which makes restarts and replays safe.
    """

    spark: SparkSession
    path: str
    catalog_name: str | None = None

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest."""
        number = number or self._newest_number()
        return (
            Version(
                **json.loads(files.read_text(self.spark, self._version_file(number)))
            )
            if number
            else Version()
        )

    def exists(self) -> bool:
        return not self._lacks(1)

    def holds(self, token: str) -> bool:
        return self.version().holds(token)

    def read(self, years: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the folders that may contain rows for `years`."""
        version = self._existing_version()
        return self._scan(
            StructType.fromJson(version.schema), version.folders_of(years)
        )

    def read_version(self, number: int) -> DataFrame:
        """Read the table as of the given version."""
        version = self._existing_version(number)
        return self._scan(StructType.fromJson(version.schema), version.folders)

    def read_or_empty(
        self, template_df: DataFrame, years: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of `template_df` if it does not exist."""
        return self.read(years) if self.exists() else template_df.limit(0)

    def paths(self) -> list[str]:
        """Return the current version's data paths, for readers outside Spark."""
        return self._resolve(self._existing_version().folders)

    def obsolete_paths(self) -> list[str]:
        """Return folders left by old versions and interrupted writes. They can be deleted once no job uses them."""
        current_folders = set(self.version().folders)
        obsolete = []
        for name in set(files.list_names(self.spark, self.path)) - current_folders:
            children = {
                f"{name}/{child}"
                for child in files.list_names(self.spark, f"{self.path}/{name}")
            }
            obsolete += (
                children - current_folders if children & current_folders else [name]
            )
        return self._resolve(sorted(obsolete))

    def adopt(self, schema: StructType, *paths: str) -> None:
        """Commit existing files as the table's contents. They are never copied or modified."""
        self._commit(
            self.version(),
            schema,
            [files.qualify_path(self.spark, path) for path in paths],
            None,
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        year: Column | None = None,
        token: str | None = None,
        force: bool = False,
        unless_empty: bool = False,
        built_from: Mapping[str, int] | None = None,
        hidden: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `rows`.

        `force` writes even if `token` matches the stored token. `unless_empty` skips the commit if `rows` is empty.
        `hidden` columns are written to the files under `paths` but excluded from the table schema.
        """
        current_version = self.version()
        if current_version.holds(token) and not force:
            self._register(current_version)
            return
        new_folders = self._write(rows, year)
        if not (unless_empty and self._scan(rows.schema, new_folders).isEmpty()):
            self._commit(
                current_version,
                rows.drop(*hidden).schema,
                new_folders,
                token,
                **(built_from or {}),
            )

    def replace_years(
        self, rows: DataFrame, years: Collection[int], *, year: Column
    ) -> None:
        """Replace the data returned by `read(years)` with `rows`. Other year partitions keep their files."""
        current_version = self.version()
        self._require_same_columns(current_version, rows)
        replaced_folders = set(current_version.folders_of(years))
        retained_folders = [
            folder
            for folder in current_version.folders
            if folder not in replaced_folders
        ]
        self._commit(
            current_version,
            rows.schema,
            retained_folders + self._write(rows, year),
            current_version.token,
        )

    def append(
        self, rows: DataFrame, *, year: Column | None = None, token: str | None = None
    ) -> None:
        """Append `rows` to the table, creating it if needed."""
        current_version = self.version()
        if current_version.holds(token):
            self._register(current_version)
            return
        self._require_same_columns(current_version, rows)
        new_folders = self._write(rows, year)
        if current_version.number and self._scan(rows.schema, new_folders).isEmpty():
            self._register(current_version)
        else:
            self._commit(
                current_version,
                rows.schema,
                current_version.folders + new_folders,
                token or current_version.token,
            )

    def compact(self, *sort_columns: str) -> None:
        """Compact small folders left by appends in each year that exceeds `MAX_FOLDERS`, sorting by `sort_columns`.

        A folder larger than all smaller ones combined is skipped, so a row is rewritten only as its partition doubles.
        """
        current_version = self.version()
        owned_folders = sorted(
            (
                folder
                for folder in current_version.folders
                if not _is_external_path(folder)
            ),
            key=lambda f: str(_parse_partition_year(f)),
        )
        for year, folders in [
            (year, list(folders))
            for year, folders in groupby(owned_folders, _parse_partition_year)
        ]:
            if len(folders) > MAX_FOLDERS:
                sizes = {
                    folder: files.get_folder_size(self.spark, f"{self.path}/{folder}")
                    for folder in folders
                }
                candidates = sorted(folders, key=sizes.get)
                while len(candidates) > 2 and 2 * sizes[candidates[-1]] > sum(
                    map(sizes.get, candidates)
                ):
                    candidates.pop()
                self._merge_folders(candidates, year, sort_columns)

    def _merge_folders(
        self, folders: list[str], year: int | None, sort_columns: Sequence[str]
    ) -> None:
        current_version = self.version()
        df = self._scan(StructType.fromJson(current_version.schema), folders).hint(
            "rebalance"
        )
        compacted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        retained_folders = [
            folder for folder in current_version.folders if folder not in folders
        ]
        new_folders = self._write(compacted_df, None if year is None else F.lit(year))
        self._commit(
            current_version,
            df.schema,
            retained_folders + new_folders,
            current_version.token,
        )

    def register(self, number: int | None = None) -> None:
        """Point the table's catalog entry, if any, at the given version, defaulting to the latest."""
        self._register(self.version(number))

    def _register(self, version: Version) -> None:
        if not (self.catalog_name and version.number):
            return
        table_root = files.qualify_path(self.spark, self.path)
        catalog.ensure_schema(
            self.spark,
            self.catalog_name.partition(".")[0],
            table_root.rpartition("/")[0],
        )
        paths = [folder for folder in version.folders if _is_external_path(folder)]
        if owned_folders := [
            folder for folder in version.folders if not _is_external_path(folder)
        ]:
            paths.append(
                files.build_glob(table_root, owned_folders)
                if len(owned_folders) > 1
                else f"{table_root}/{owned_folders[0]}"
            )
        schema = StructType.fromJson(version.schema)
        if len(version.folders) == 1:
            catalog.point_table_at(self.spark, self.catalog_name, schema, paths[0])
        else:
            catalog.create_parquet_view(self.spark, self.catalog_name, schema, paths)

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _lacks(self, number: int) -> bool:
        return not files.exists(self.spark, self._version_file(number))

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=self._lacks)
            - 1
        )

    def _existing_version(self, number: int | None = None) -> Version:
        version = self.version(number)
        if not version.number:
            raise MissingTableError(f"No table has been written to {self.path}")
        return version

    def _resolve(self, folders: Sequence[str]) -> list[str]:
        return [
            folder if _is_external_path(folder) else f"{self.path}/{folder}"
            for folder in folders
        ]

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*self._resolve(folders))

    def _require_same_columns(self, version: Version, rows: DataFrame) -> None:
        incoming_schema = rows.schema.simpleString()
        if version.number and incoming_schema != (
            stored_schema := StructType.fromJson(version.schema).simpleString()
        ):
            raise ValueError(
                f"{self.path} holds {stored_schema}, not {incoming_schema}"
            )

    def _write(self, rows: DataFrame, year: Column | None) -> list[str]:
        """Write `rows` to at least one new folder, so even an empty table has a file containing its schema."""
        name = f"data-{uuid4().hex}"
        writer = (
            rows.write
            if year is None
            else rows.withColumn(YEAR_COLUMN, year).write.partitionBy(YEAR_COLUMN)
        )
        writer.parquet(f"{self.path}/{name}", compression="zstd")
        if year is None:
            return [name]
        partitions = files.list_names(self.spark, f"{self.path}/{name}")
        return [f"{name}/{partition}" for partition in partitions] or self._write(
            rows.limit(0), None
        )

    def _commit(
        self,
        parent_version: Version,
        schema: StructType,
        folders: list[str],
        token: str | None,
        **built_from: int,
    ) -> None:
        version = Version(
            parent_version.number + 1, schema.jsonValue(), folders, token, built_from
        )
        folder, _, name = self._version_file(version.number).rpartition("/")
        files.create_text(self.spark, folder, name, json.dumps(asdict(version)))
        self._register(version)
