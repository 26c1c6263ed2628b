"""Build the silver and gold layers from the bronze tables."""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.models import marts, staging, star
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import create_small_dataframe, count_table_rows
from skyledger.plans.load import register_existing_load
from skyledger.sources.inputs import register_inputs
from skyledger.storage.table import MissingTableError, StoredTable
from skyledger.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A warehouse model: either a table that `compute` builds from its `inputs`, or a staging view.

    Models with `ignores_repeats` set read their staging inputs without the cost of deduplication.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame] | staging.StagingRules
    ignores_repeats: bool = False

    @property
    def materialization(self) -> str:
        return "view" if isinstance(self.compute, staging.StagingRules) else "table"


# Source tables for the build, mapped to their layers.
SOURCES = {"weather": "bronze", "holidays": "bronze", "country_zones": "lookup"}

# Layer for intermediate tables that only feed downstream models.
WORK_LAYER = "work"

# SQL schema that exposes the fact table with the exact dimension versions it was built from.
STAR_LAYER = "star"

FACT = "fact_daily_weather"
DIMENSIONS = ("dim_date", "dim_location", "dim_holiday")
STAR_MODELS = (FACT, *DIMENSIONS)

_FACT = (FACT,)
_TOTALS = ("monthly_totals",)

# Models in a stage depend only on sources and earlier stages, so they are built concurrently.
BUILD_STAGES = (
    (
        Model("stg_weather", "silver", ("weather",), staging.WEATHER_RULES),
        Model("stg_holidays", "silver", ("holidays",), staging.HOLIDAY_RULES),
    ),
    (
        Model(
            "silver_weather_holidays",
            "silver",
            ("stg_weather", "stg_holidays"),
            star.silver_weather_holidays,
        ),
        Model(
            "dim_date", "gold", ("stg_weather",), star.dim_date, ignores_repeats=True
        ),
        Model(
            "dim_location",
            "gold",
            ("stg_weather", "country_zones"),
            star.dim_location,
            ignores_repeats=True,
        ),
        Model("dim_holiday", "gold", ("stg_holidays",), star.dim_holiday),
    ),
    (
        Model(
            FACT,
            "gold",
            ("silver_weather_holidays", "dim_location", "dim_holiday"),
            star.fact_daily_weather,
        ),
    ),
    (
        Model("monthly_totals", WORK_LAYER, _FACT, marts.monthly_totals),
        Model("mart_per_holiday", "gold", _FACT, marts.per_holiday),
        Model(
            "mart_extreme_weather_events", "gold", _FACT, marts.extreme_weather_events
        ),
    ),
    (
        Model("mart_weather_summary", "gold", _TOTALS, marts.weather_summary),
        Model(
            "mart_yearly_climate_trends", "gold", _TOTALS, marts.yearly_climate_trends
        ),
        Model("mart_monthly_seasonality", "gold", _TOTALS, marts.monthly_seasonality),
        Model("mart_rain_probability", "gold", _TOTALS, marts.rain_probability),
    ),
)
_ALL_MODELS = {model.name: model for stage in BUILD_STAGES for model in stage}
MODELS = {
    name: model for name, model in _ALL_MODELS.items() if model.layer != WORK_LAYER
}
MARTS = tuple(name for name in MODELS if name.startswith("mart_"))
LAYERS = SOURCES | {name: model.layer for name, model in _ALL_MODELS.items()}


class BuildError(RuntimeError):
    """Raised when models fail, after all models that do not depend on them have been built."""

    def __init__(
        self, errors: Mapping[str, Exception], skipped: Collection[str]
    ) -> None:
        super().__init__(
            f"Failed: {', '.join(errors)}. Skipped: {', '.join(skipped) or 'none'}."
        )
        self.errors, self.skipped = errors, skipped


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.read(LAYERS[name], name)


def _get_star_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the fact version and its dimension versions. Builds rekey dimensions first, so the latest may not match."""
    fact_version = warehouse.table("gold", FACT).version()
    return {FACT: fact_version.number} | {
        name: fact_version.built_from.get(name, 0) for name in DIMENSIONS
    }


def read_star(warehouse: Warehouse, *names: str) -> list[DataFrame]:
    """Read a consistent snapshot of the given star schema tables, even during a build or after an interrupted one."""
    versions = _get_star_versions(warehouse)
    return [
        warehouse.table("gold", name).read_version(versions[name]) for name in names
    ]


def register_star(warehouse: Warehouse) -> None:
    """Register the snapshot used by `read_star` in the `STAR_LAYER` schema."""
    for name, version in _get_star_versions(warehouse).items():
        replace(
            warehouse.table("gold", name),
            catalog_name=warehouse.sql_name(STAR_LAYER, name),
        ).register(version)


def register_sources(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Register the bronze tables and zone lookup in `data_dir` as warehouse sources, without copying them."""
    register_inputs(
        warehouse.table("lookup", "country_zones"), data_dir, "country_zones"
    )
    return register_existing_load(warehouse, data_dir)


def _define_view(warehouse: Warehouse, model: Model) -> None:
    (source,) = model.inputs
    query = model.compute.view_query(
        warehouse.spark, warehouse.sql_name(LAYERS[source], source)
    )
    warehouse.define_view(model.layer, model.name, query)


def register_models(warehouse: Warehouse) -> Warehouse:
    """Register the stored tables and staging views in a new session's catalog."""
    run_concurrently(warehouse.spark, StoredTable.register, warehouse.tables())
    for model in BUILD_STAGES[0]:
        if all(
            warehouse.table(LAYERS[source], source).exists() for source in model.inputs
        ):
            _define_view(warehouse, model)
    return warehouse


def _get_upstream(name: str) -> set[str]:
    """Return the model or source together with all of its transitive dependencies."""
    return (
        {name}
        if name in SOURCES
        else {name}.union(*map(_get_upstream, _ALL_MODELS[name].inputs))
    )


def _get_source_fingerprint(warehouse: Warehouse, name: str) -> str:
    """Return a fingerprint of the model's upstream source versions."""
    versions = {
        source: warehouse.table(SOURCES[source], source).version()
        for source in _get_upstream(name) & {*SOURCES}
    }
    if missing := [
        source for source, version in versions.items() if not version.number
    ]:
        raise MissingTableError(f"Not loaded yet: {', '.join(sorted(missing))}")
    return (
        "built from "
        + hashlib.sha256(repr(sorted(versions.items())).encode()).hexdigest()
    )


def _read_model_input(warehouse: Warehouse, model: Model, name: str) -> DataFrame:
    input_model = _ALL_MODELS.get(name)
    if model.ignores_repeats and input_model and input_model.materialization == "view":
        return input_model.compute.apply(
            read_model(warehouse, *input_model.inputs), distinct=False
        )
    return read_model(warehouse, name)


def _build_model(warehouse: Warehouse, model: Model, force: bool) -> str:
    if model.materialization == "view":
        _define_view(warehouse, model)
        return "built"
    table = warehouse.table(model.layer, model.name)
    fingerprint = _get_source_fingerprint(warehouse, model.name)
    if table.holds(fingerprint) and not force:
        table.register()
        return "current"
    df = model.compute(
        *(_read_model_input(warehouse, model, name) for name in model.inputs)
    )
    dim_versions = {
        name: warehouse.table("gold", name).version().number
        for name in DIMENSIONS
        if model.name == FACT
    }
    table.replace(df, token=fingerprint, force=force, built_from=dim_versions)
    return "built"


def build_warehouse(
    warehouse: Warehouse,
    models: Collection[str] = tuple(MODELS),
    *,
    force: bool = False,
) -> dict[str, str]:
    """Build the given models and their dependencies. Return each model's status, 'built' or 'current'.

    Tables that are up to date with their sources are not rebuilt, so an interrupted build resumes where it
    stopped. Use `force` to rebuild them anyway, which is required after a model's code changes. A failed model
    blocks only its downstream models, and `BuildError` is raised once the rest have finished.
    """
    if unknown := set(models) - set(MODELS):
        raise ValueError(
            f"Unknown models: {', '.join(sorted(unknown))}. Known: {', '.join(MODELS)}"
        )
    required = set().union(*map(_get_upstream, models))
    statuses: dict[str, str] = {}
    errors: dict[str, Exception] = {}

    def try_build(model: Model) -> None:
        if any(statuses.get(name) in ("failed", "skipped") for name in model.inputs):
            statuses[model.name] = "skipped"
        else:
            try:
                statuses[model.name] = _build_model(warehouse, model, force)
            except Exception as error:
                logger.exception("Model %s failed", model.name)
                statuses[model.name], errors[model.name] = "failed", error
        logger.info("Model %s: %s", model.name, statuses[model.name])

    for source, layer in SOURCES.items():
        warehouse.table(layer, source).register()
    for stage in BUILD_STAGES:
        run_concurrently(
            warehouse.spark,
            try_build,
            (model for model in stage if model.name in required),
        )
    if warehouse.objects(STAR_LAYER):
        register_star(warehouse)
    if errors:
        skipped = [name for name in MODELS if statuses.get(name) == "skipped"]
        raise BuildError(errors, skipped) from next(iter(errors.values()))
    return statuses


def build_report(warehouse: Warehouse) -> DataFrame:
    """Report each stored model's layer, materialization, row count and, where applicable, distinct city count."""
    model_dfs = {name: read_model(warehouse, name) for name in MODELS}
    city_columns = {
        name: column
        for name, df in model_dfs.items()
        for column in {"city", "city_name"} & {*df.columns}
    }
    metadata_df = create_small_dataframe(
        warehouse.spark,
        ((model.name, model.layer, model.materialization) for model in MODELS.values()),
        "name string, layer string, materialization string",
    )
    return metadata_df.join(
        count_table_rows(warehouse.spark, model_dfs, city_columns), "name"
    ).selectExpr(
        "name AS model",
        "layer",
        "materialization",
        "row_count",
        "distinct_values AS city_count",
    )
