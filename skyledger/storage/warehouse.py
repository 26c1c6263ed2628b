"""A warehouse of tables grouped into layers. Each layer maps to a directory and a catalog schema."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage import catalog, files
from skyledger.storage.scratch import scratch_path
from skyledger.storage.table import StoredTable


@dataclass(frozen=True)
class Warehouse:
    """Tables stored at `<location>/<layer>/<name>` and registered as `<prefix><layer>.<name>`.

    Warehouses that share a catalog need different prefixes.
    """

    spark: SparkSession
    location: str
    prefix: str = ""

    def __post_init__(self) -> None:
        if not re.fullmatch(r"([a-z_][a-z0-9_]*)?", self.prefix):
            raise ValueError(
                f"A schema prefix is a lower-case SQL identifier, not {self.prefix!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse in scratch space."""
        return cls(
            spark, scratch_path(spark, "warehouse"), f"scratch_{uuid4().hex[:12]}_"
        )

    def schema(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def sql_name(self, layer: str, name: str) -> str:
        return f"{self.schema(layer)}.{name}"

    def table(self, layer: str, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.location}/{layer}/{name}", self.sql_name(layer, name)
        )

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.sql_name(layer, name))

    def define_view(self, layer: str, name: str, query: str) -> None:
        catalog.ensure_schema(
            self.spark,
            self.schema(layer),
            files.qualify_path(self.spark, f"{self.location}/{layer}"),
        )
        catalog.define_view(self.spark, self.sql_name(layer, name), query)

    def objects(self, layer: str) -> list[str]:
        """List a layer's tables and views in the catalog. The list is empty if the layer does not exist."""
        return catalog.list_objects(self.spark, self.schema(layer))

    def tables(self) -> list[StoredTable]:
        """List all tables under the warehouse location, including those not registered in the catalog."""
        return [
            self.table(layer, name)
            for layer in files.list_names(self.spark, self.location)
            for name in files.list_names(self.spark, f"{self.location}/{layer}")
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.location}/_checkpoints/{stream_name}"
