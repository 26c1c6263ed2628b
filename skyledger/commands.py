"""CLI command implementations. A command that returns False produces a non-zero exit code."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.config import DEFAULT_CITY_PAIR, LoadRun
from skyledger.incremental import backfill, batches, locations, readings, yearly_mart
from skyledger.incremental.restatement import restate_calendar
from skyledger.incremental.weekly import WeeklyStarSchema
from skyledger.plans import build, lifecycle, load, refresh
from skyledger.quality.quarantine import quarantine_weather
from skyledger.serving import dashboards, documents, exports, publish
from skyledger.serving.panels import Panel
from skyledger.serving.saved_panels import PANEL_RUNS, check_panels
from skyledger.sources.inputs import read_input, stream_input
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import ingest, marts

# Maps each stream name to its job, its streaming source and an optional lookup table.
STREAMS = {
    "payload_ingest": (ingest.payload_ingest, "weather_payloads", "city_config"),
    "silver_enrich": (ingest.silver_enrich, "weather_updates", "stg_holidays"),
    "latest_readings": (marts.latest_readings, "weather_updates"),
    "weekly_extremes": (marts.weekly_extremes, "weather_updates"),
    "rain_probability": (marts.rain_probability, "weather_updates", "stg_holidays"),
    "holiday_rain_alerts": (
        marts.holiday_rain_alerts,
        "weather_updates",
        "stg_holidays",
    ),
}


@dataclass(frozen=True)
class Commands:
    """The jobs for one warehouse. Each prints its results, limited to `shown_rows` rows per table."""

    warehouse: Warehouse
    shown_rows: int

    def adopt(self, data: str) -> None:
        """Initialise the warehouse by registering the bronze tables in a data directory, without copying them."""
        self._show(lifecycle.inventory(build.register_sources(self.warehouse, data)))

    def load(self, data: str, run: LoadRun) -> None:
        """Overwrite the bronze and raw tables with the landed payloads from both feeds."""
        load.load_feeds(
            self.warehouse, load.Landing.read(self.warehouse.spark, data), run
        )
        load.load_zones(self.warehouse, self._input(data, "country_zones"), run)
        self._show(load.load_report(self.warehouse, run))

    def build(self, names: Sequence[str], force: bool) -> None:
        """Build the named silver and gold models (all by default), skipping those that are up to date."""
        for model, status in build.build_warehouse(
            self.warehouse, names or build.MODELS, force=force
        ).items():
            print(f"{model}: {status}")

    def test(self) -> bool:
        """Run the declared data tests on the materialized models, and fail if any test fails."""
        report = refresh.run_warehouse_tests(self.warehouse)
        self._show(report.results)
        return report.passed

    def refresh(self, data: str, run: LoadRun) -> None:
        """Load, build and test. Test failures are reported but do not block the refresh."""
        landing = load.Landing.read(self.warehouse.spark, data)
        result = refresh.refresh_warehouse(
            self.warehouse, landing, self._input(data, "country_zones"), run
        )
        self._show(result.tests.results)
        self._show(result.summary)

    def append(self, data: str) -> None:
        """Append the weekly batches that are not yet in the bronze weather table."""
        bronze = self.warehouse.table("bronze", "weather")
        self._show(batches.append_batches(bronze, self._input(data, "weather_updates")))

    def merge(self, data: str) -> None:
        """Upsert the weekly updates into the current readings and refresh the yearly mart."""
        readings_table = readings.readings_table(self.warehouse)
        mart = yearly_mart.mart_table(self.warehouse)
        if not mart.exists():
            readings.merge_readings(
                readings_table, self.warehouse.read("bronze", "weather")
            )
            yearly_mart.store_yearly_mart(mart, readings_table.read())
        updates = self._input(data, "weather_updates")
        readings.merge_readings(readings_table, updates)
        yearly_mart.refresh_yearly_mart(mart, readings_table.read(), updates)
        self._show(mart.read().filter("touched"))

    def weekly(self, data: str) -> None:
        """Apply the weekly updates to the star schema and its marts, keeping surrogate keys stable."""
        star_schema = WeeklyStarSchema(self.warehouse)
        zones = self._input(data, "country_zones")
        star_schema.start(
            self.warehouse.read("bronze", "weather"),
            build.read_model(self.warehouse, "stg_holidays"),
            zones,
        )
        star_schema.take_in(self._input(data, "weather_updates"), zones)
        self._show(star_schema.table("mart_weather_summary").read())

    def fold(self) -> None:
        """Compact the changes accumulated by `merge` and `weekly` into their base tables to keep reads fast."""
        star_schema = WeeklyStarSchema(self.warehouse)
        merge_tables = readings.readings_table(self.warehouse), yearly_mart.mart_table(
            self.warehouse
        )
        for table in (
            *merge_tables,
            star_schema.fact,
            star_schema.totals,
            star_schema.events,
        ):
            table.fold()

    def backfill(self, data: str, run: LoadRun) -> None:
        """Backfill missing days in the bronze weather table from the landed payloads, and show the remaining gaps."""
        bronze = self.warehouse.table("bronze", "weather")
        cities = self._input(data, "city_config")
        backfill.backfill(bronze, self._input(data, "weather_payloads"), cities, run)
        self._show(backfill.build_backfill_report(bronze, cities, run))

    def restate(self, data: str, run: LoadRun) -> None:
        """Apply the landed holiday calendars to the built models, and show the holidays whose metrics change."""
        payloads = self._input(data, "holiday_payloads")
        cities = self._input(data, "city_config")
        self._show(
            restate_calendar(self.warehouse, payloads, cities, run).filter(
                "change_type != 'same'"
            )
        )

    def merge_locations(self, data: str) -> None:
        """Insert new locations into the location dimension. Unlike a rebuild, this preserves existing keys."""
        dimension = self.warehouse.table("gold", "dim_location")
        updates = self._input(data, "weather_updates")
        zones = self._input(data, "country_zones")
        self._show(
            locations.merge_locations(dimension, updates, zones).filter("is_new")
        )

    def stream(
        self, stream: str, data: str, every: str | None, files_per_batch: int | None
    ) -> None:
        """Run a stream until all available data is processed, or indefinitely at a fixed trigger interval."""
        job, source_name, *lookup_names = STREAMS[stream]
        stream_df = stream_input(
            self.warehouse.spark, data, source_name, files_per_batch=files_per_batch
        )
        lookup_dfs = (
            (
                build.read_model(self.warehouse, name)
                if name in build.MODELS
                else self._input(data, name)
            )
            for name in lookup_names
        )
        job(self.warehouse, stream_df, *lookup_dfs).start(every).awaitTermination()

    def quarantine(self) -> None:
        """Split the bronze weather table into accepted and quarantined rows."""
        quarantined = quarantine_weather(
            self.warehouse, self.warehouse.read("bronze", "weather")
        )
        self._show(quarantined.groupBy("reasons").count())

    def archive(self, location: str, cutoff_year: int) -> None:
        """Copy bronze weather rows from before the cutoff year to cold storage."""
        lifecycle.archive_weather(
            self.warehouse.read("bronze", "weather"), location, cutoff_year
        )
        self._show(lifecycle.archive_report(self.warehouse.spark, location))

    def rollover(self, run: LoadRun) -> None:
        """Purge bronze rows that have aged out of the rolling retention window."""
        self._show(lifecycle.enforce_retention(self.warehouse, run))

    def inventory(self) -> None:
        """List every table and view in the four layers with its row count."""
        self._show(lifecycle.inventory(self.warehouse))

    def obsolete(self) -> None:
        """List directories that are no longer referenced by any table, for a cleanup job to remove."""
        for table in self.warehouse.tables():
            for path in table.obsolete_paths():
                print(path)

    def publish(self) -> None:
        """Publish the gold tables under the names that dashboards use, and list them."""
        publish.publish_gold(self.warehouse)
        print(*publish.list_published(self.warehouse), sep="\n")

    def sql(self, statement: str, values: Sequence[str]) -> None:
        """Run a read-only query against the published tables."""
        publish.publish_gold(self.warehouse)
        self._show(publish.run_sql(self.warehouse, statement, values))

    def insights(self) -> None:
        """Show the insight report for all cities."""
        self._show_panels(documents.insight_report(self.warehouse))

    def report(self, city: str) -> None:
        """Show the full report for one city."""
        self._show_panels(documents.city_report(self.warehouse, city))

    def refresh_dashboards(self) -> None:
        """Materialize the dashboard panels for every city, and show those that are empty."""
        dashboards.refresh_city_dashboards(self.warehouse)
        self._show(self.warehouse.read(*dashboards.EMPTY_CITY_PANELS))

    def dashboard(self, city: str) -> None:
        """Show the materialized dashboard for one city."""
        self._show_panels(dashboards.city_dashboard(self.warehouse, city))

    def overview(self, compared: Sequence[str]) -> None:
        """Materialize and show the overview dashboard, which compares two cities."""
        publish.publish_gold(self.warehouse)
        self._show_panels(
            dashboards.refresh_overview_dashboard(self.warehouse, tuple(compared))
        )

    def check_panels(self, data: str) -> bool:
        """Run every dashboard panel's saved SQL for the configured cities, and fail if any query cannot run."""
        publish.publish_gold(self.warehouse)
        results = check_panels(
            self.warehouse, self._input(data, "city_config"), DEFAULT_CITY_PAIR
        )
        self._show(self.warehouse.read(*PANEL_RUNS))
        self._show(results.filter("status != 'PASS'"))
        return results.filter("status = 'FAIL'").isEmpty()

    def export(self, location: str) -> None:
        """Export the raw tables and four derived tables for a reporting tool."""
        exports.export_tables(*self._raw_tables(), location)
        self._show(exports.table_export_report(self.warehouse.spark, location))

    def questions(self, location: str) -> None:
        """Run the reporting tool's saved questions against an export."""
        self._show_panels(documents.saved_questions(self.warehouse.spark, location))

    def endpoints(self, location: str, names: Sequence[str]) -> None:
        """Write the named raw-table reports (all by default) as JSON records."""
        exports.export_endpoints(
            *self._raw_tables(), location, names or exports.ENDPOINTS
        )
        self._show(
            exports.endpoint_report(
                self.warehouse.spark, location, names or exports.ENDPOINTS
            )
        )

    def _input(self, data_dir: str, table_name: str) -> DataFrame:
        return read_input(self.warehouse.spark, data_dir, table_name)

    def _raw_tables(self) -> tuple[DataFrame, DataFrame]:
        return self.warehouse.read("raw", "weather"), self.warehouse.read(
            "raw", "holidays"
        )

    def _show(self, df: DataFrame) -> None:
        df.show(self.shown_rows, truncate=False)

    def _show_panels(self, panels: Mapping[int, Panel] | Mapping[str, Panel]) -> None:
        for panel in panels.values():
            print(panel.title)
            self._show(panel.display())
