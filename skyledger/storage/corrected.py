"""Merge-on-read storage for large tables, where write cost depends only on the size of the corrections."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import get_distinct_years
from skyledger.operators.sizing import fits_broadcast
from skyledger.storage.table import StoredTable
from skyledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MergeOnReadTable:
    """A view over two stored tables: a base partitioned by year, and the corrections made since it was written.

    The latest correction for a key supersedes all other rows with that key. Corrections span all years, so applying
    them directly would rewrite the base each time; `fold` does that on demand. `year` is a SQL expression whose value
    must never change for a key. Reads are cheapest when the last column in `keys` increases as rows are added.
    """

    warehouse: Warehouse
    layer: str
    name: str
    keys: tuple[str, ...]
    year: str

    @property
    def base(self) -> StoredTable:
        return self.warehouse.table(self.layer, f"{self.name}_base")

    @property
    def corrections(self) -> StoredTable:
        return self.warehouse.table(self.layer, f"{self.name}_corrections")

    def exists(self) -> bool:
        return self.base.exists()

    def read(self) -> DataFrame:
        """Return the current rows with corrections applied."""
        if not self.corrections.exists():
            return self.base.read()
        corrections = self.corrections.read()
        placeholders = ("{base}", "{corrections}")
        run_query = partial(
            self.warehouse.spark.sql, base=self.base.read(), corrections=corrections
        )
        if fits_broadcast(corrections):
            return run_query(self._query(*placeholders))
        join_strategy = (
            "BROADCAST"
            if fits_broadcast(run_query(self._reaching_back(*placeholders)))
            else "SHUFFLE_HASH"
        )
        return run_query(self._query(*placeholders, join_strategy))

    def put(self, df: DataFrame) -> None:
        """Atomically upsert rows by key. The first write creates the base table."""
        if self.exists():
            self.base.register()
            self.corrections.append(
                df.withColumn("_revision", F.lit(self.corrections.version().number))
            )
            self.corrections.compact()
            join_strategy = (
                None if fits_broadcast(self.corrections.read()) else "SHUFFLE_HASH"
            )
            view_sql = self._query(
                self.base.catalog_name, self.corrections.catalog_name, join_strategy
            )
        else:
            self.base.replace(df, year=F.expr(self.year))
            view_sql = f"TABLE {self.base.catalog_name}"
        self.warehouse.define_view(self.layer, self.name, view_sql)

    def fold(self) -> None:
        """Compact corrections into the affected base partitions, then clear them. Query results never change."""
        year = F.expr(self.year)
        if self.corrections.exists() and (
            years := get_distinct_years(self.corrections.read(), year)
        ):
            self.base.replace_years(
                self.read().filter(year.isin(years)), years, year=year
            )
            self.corrections.replace(self.corrections.read().limit(0))

    def _reaching_back(self, base: str, corrections: str) -> str:
        """Build SQL for corrections that may match a base row: last key column null or at most the base's maximum."""
        last_key = self.keys[-1]
        return f"SELECT * FROM {corrections} WHERE {last_key} IS NULL OR {last_key} <= (SELECT max({last_key}) FROM {base})"

    def _query(
        self, base: str, corrections: str, join_strategy: str | None = None
    ) -> str:
        """Build SQL for the current rows. Pass `join_strategy` if the corrections are too large to broadcast."""
        join_condition = " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
        candidate_updates = corrections
        base_join_hint = ""
        self_join_hint = ""
        if join_strategy:
            candidate_updates = f"({self._reaching_back(base, corrections)})"
            base_join_hint = f"/*+ {join_strategy}(new) */"
            self_join_hint = "/*+ MERGE(new) */"
        return f"""
            SELECT {base_join_hint} * FROM {base} AS old ANTI JOIN {candidate_updates} AS new ON {join_condition}
            UNION ALL
            SELECT {self_join_hint} * EXCEPT (_revision)
            FROM {corrections} AS old ANTI JOIN {corrections} AS new ON {join_condition} AND new._revision > old._revision"""
