"""Tests for published views, ad hoc SQL, dashboards, reports and exports."""

import gzip
import json
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import ParseException

from skyledger.config import DEFAULT_CITY, DEFAULT_CITY_PAIR
from skyledger.plans.build import FACT, STAR_MODELS, BuildError, build_warehouse
from skyledger.plans.queries import build_scratch_warehouse
from skyledger.serving import (
    dashboards,
    documents,
    exports,
    publish,
    queries,
    saved_panels,
)
from skyledger.storage import files
from tests.support.results import assert_rows, collect_rows, collect_values
from tests.support.rows import (
    configured,
    holiday,
    create_holiday_df,
    create_input_df,
    reading,
    create_weather_df,
    write_tables,
)
from tests.support.stops import stop_before, fail_before_commit

SPECIAL_CHARS_CITY = ' Zoë, "the Port" '


@pytest.fixture(scope="module")
def published(odd_warehouse):
    publish.publish_gold(odd_warehouse)
    return odd_warehouse


def read_endpoint_records(endpoint_dir: Path) -> list[dict]:
    """Read an endpoint's JSON Lines records in file order, without using Spark."""
    return [
        json.loads(line)
        for path in sorted(endpoint_dir.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def test_lists_tables_and_aliases_after_republishing(published):
    publish.publish_gold(published)
    assert publish.list_published(published) == sorted(
        [*publish.GOLD_MODELS, *publish.LEGACY_ALIASES]
    )


def test_published_views_reflect_rebuilt_table(spark, warehouse):
    mart = warehouse.table("gold", "mart_weather_summary")
    mart.replace(spark.range(1))
    publish.publish_gold(warehouse, ["mart_weather_summary"])
    assert warehouse.read(publish.LAYER, "summary").count() == 1
    mart.replace(spark.range(2))
    assert warehouse.read(publish.LAYER, "summary").count() == 2


def test_run_sql_binds_parameters_and_preserves_aliases_and_order(published):
    query = (
        "SELECT day_type AS `Day Type (%)` FROM summary WHERE city = ? ORDER BY 1 DESC;"
    )
    assert collect_values(
        publish.run_sql(published, query, [DEFAULT_CITY]), "Day Type (%)"
    ) == ["Regular Day", "Holiday"]
    assert publish.run_sql(
        published, 'SELECT count(*) AS "# Days" FROM dim_date'
    ).columns == ["# Days"]
    named_param_query = "WITH places AS (SELECT * FROM gold_dim_location) SELECT * FROM places WHERE city_name = :city -- all"
    assert publish.run_sql(
        published, named_param_query, {"city": "x' OR '1' = '1"}
    ).isEmpty()


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW summary",
        "SELECT 1; DROP VIEW summary",
        "INSERT INTO dim_date SELECT * FROM dim_date",
        "WITH days AS (SELECT * FROM dim_date) INSERT INTO dim_date SELECT * FROM days",
        "SET spark.sql.ansi.enabled = false",
    ],
)
def test_run_sql_rejects_mutating_statements(published, statement):
    with pytest.raises(ParseException):
        publish.run_sql(published, statement)


@pytest.mark.parametrize(
    ("statement", "advice"),
    [
        ("show tables", "list_published.*dim_date"),
        ("SELECT CAST(year AS VARCHAR) FROM yearly_trend", "AS STRING"),
    ],
)
def test_run_sql_suggests_alternatives_for_other_dialects(published, statement, advice):
    with pytest.raises(ValueError, match=advice):
        publish.run_sql(published, statement)


def test_fact_keys_match_dimensions_after_interrupted_build(spark, tmp_path):
    def get_max_temps_by_holiday():
        join_sql = "SELECT named.holiday_name, temperature_2m_max FROM fact_daily_weather JOIN dim_holiday AS named"
        max_temps = dict(
            collect_rows(
                publish.run_sql(
                    warehouse, f"{join_sql} USING (holiday_id) WHERE holiday_id > 0"
                )
            )
        )
        assert max_temps == dict(
            collect_rows(
                documents.insight_report(warehouse)[3].rows,
                "holiday_name",
                "avg_max_temp",
            )
        )
        return max_temps

    weather = [
        reading("2021-01-01", 1.0),
        reading("2021-04-01", 12.0),
        reading("2021-07-01", 30.0),
    ]
    holidays = [holiday("2021-01-01", "New Year"), holiday("2021-07-01", "Summer")]
    data_dir = write_tables(tmp_path, bronze_weather=weather, bronze_holidays=holidays)
    warehouse = build_scratch_warehouse(spark, data_dir, STAR_MODELS)
    warehouse.table("bronze", "holidays").append(
        create_holiday_df(spark, holiday("2021-04-01", "April"))
    )
    with fail_before_commit(FACT), pytest.raises(BuildError):
        build_warehouse(warehouse, STAR_MODELS)
    publish.publish_gold(warehouse, STAR_MODELS)
    assert get_max_temps_by_holiday() == {"New Year": 1, "Summer": 30}
    build_warehouse(warehouse, STAR_MODELS)
    assert get_max_temps_by_holiday() == {"April": 12, "New Year": 1, "Summer": 30}


def test_panel_failures_are_reported_and_isolated(spark, published):
    # Two deliberately broken panels: one fails during analysis, the other during execution.
    broken_panels = {
        ("city", 2): "SELECT nothing FROM summary",
        ("overview", 1): "SELECT int(city) AS `No.` FROM summary",
    }
    cities_df = create_input_df(
        spark,
        "city_config",
        [configured(1, DEFAULT_CITY), configured(2, f" {DEFAULT_CITY}")],
    )
    panels = {("city", 5): saved_panels.SAVED_PANELS["city", 5]} | broken_panels
    checks_df = saved_panels.check_panels(
        published, cities_df, DEFAULT_CITY_PAIR, panels
    ).orderBy("panel", "city")
    assert collect_rows(checks_df, "row_count", "status") == [
        *[(None, "FAIL")] * 3,
        (0, "WARN"),
        (6, "PASS"),
    ]
    assert "`nothing`" in collect_values(checks_df, "error")[1]
    (titles,) = collect_values(
        published.read(*saved_panels.PANEL_RUNS).filter("panel = 5 AND seconds > 0"),
        "titles",
    )
    assert titles == ["City", "Year", "Mean High (°C)", "Mean Low (°C)"]


def test_city_dashboards_load_in_one_job_and_report_empty_panels(spark, published):
    dashboards.refresh_city_dashboards(published)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "one dashboard")
    panels = dashboards.city_dashboard(published, DEFAULT_CITY)
    assert all(panel.display().collect() for panel in panels.values())
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("one dashboard")) == 1
    )
    assert dashboards.find_empty_panels(panels) == []
    assert panels[2].display().columns == [
        "Day Type",
        "Mean High (°C)",
        "Mean Low (°C)",
    ]
    assert collect_values(panels[8].display(), "Place") == list(range(1, 11))
    assert dashboards.find_empty_panels(
        dashboards.city_dashboard(published, "Nowhere")
    ) == list(range(1, 9))
    assert_rows(
        published.read(*dashboards.EMPTY_CITY_PANELS),
        [("\U0001d538shby", 4), ("\U0001d538shby", 8)],
    )


def test_overview_headings_include_compared_cities(published):
    panels = dashboards.refresh_overview_dashboard(published, DEFAULT_CITY_PAIR)
    assert panels[5].display().columns == [
        "Year",
        "Brindlemouth: Mean High (°C)",
        "Kel'Ossua: Mean High (°C)",
    ]


def test_every_report_section_has_distinct_readable_headings(published):
    sections = [
        *documents.insight_report(published).values(),
        *documents.city_report(published, DEFAULT_CITY).values(),
    ]
    for section in sections:
        headings = section.display().columns
        assert len(set(headings)) == len(headings) and not any(
            "_" in heading for heading in headings
        )


def test_city_filter_treats_wildcards_as_literals(published):
    assert all(
        section.rows.isEmpty()
        for section in documents.city_report(published, "Kel%").values()
    )


def test_export_preserves_strings_and_overwrites_only_on_success(spark, tmp_path):
    rows = [
        reading("2021-01-01", None, city=SPECIAL_CHARS_CITY),
        reading(None, city="", country=None),
    ]
    for weather in ([reading("2020-01-01")], rows):
        exports.export_tables(
            create_weather_df(spark, *weather),
            create_holiday_df(spark),
            str(tmp_path),
            ["weather"],
        )
    with stop_before(files, "move", lambda *_: True), pytest.raises(InterruptedError):
        exports.export_tables(
            create_weather_df(spark, reading(None)),
            create_holiday_df(spark),
            str(tmp_path),
            ["weather"],
        )
    assert_rows(spark.read.parquet(str(tmp_path / "weather")), rows)
    assert_rows(
        duckdb.sql(f"FROM '{tmp_path}/weather/**/*.parquet'").to_arrow_table(), rows
    )


def test_export_does_not_overwrite_externally_created_directory(spark, tmp_path):
    (tmp_path / "weather").mkdir()
    with pytest.raises(FileExistsError, match="not written by this library"):
        exports.export_tables(
            create_weather_df(spark),
            create_holiday_df(spark),
            str(tmp_path),
            ["weather"],
        )


def test_exported_wettest_holidays_break_ties_by_subsecond_timestamp(spark, tmp_path):
    weather_df = create_weather_df(
        spark,
        reading("2021-01-01 00:00:00.7"),
        reading("2021-01-01 00:00:00.2", city="Zell"),
    )
    exports.export_tables(
        weather_df,
        create_holiday_df(spark, holiday("2021-01-01", "Not a Holiday")),
        str(tmp_path),
    )
    result_df = documents.saved_questions(spark, str(tmp_path))[4].display()
    assert collect_rows(result_df, "City", "Holiday") == [
        ("Zell", "Not a Holiday"),
        ("Ashby", "Not a Holiday"),
    ]


def test_endpoint_records_are_strict_json_with_all_fields(spark, tmp_path):
    weather_df = create_weather_df(
        spark, reading("2021-01-01", float("nan"), rain=1.5, city=SPECIAL_CHARS_CITY)
    )
    for _ in range(2):
        exports.export_endpoints(
            weather_df,
            create_holiday_df(spark, holiday("2021-01-01")),
            str(tmp_path),
            ["timeline"],
        )
    assert read_endpoint_records(tmp_path / "timeline") == [
        {
            "date_text": "2021-01-01 00:00:00",
            "city": SPECIAL_CHARS_CITY,
            "max_temp": None,
            "precipitation": 1.5,
            "is_holiday": 1,
            "day_label": "Lantern Day",
        }
    ]


def test_endpoint_records_are_sorted_and_numbered_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    timestamps = [
        *(
            f"{year}-01-01 00:00:00.{tenth}"
            for year in range(2015, 2022)
            for tenth in range(10)
        ),
        None,
    ]
    sort_keys = [
        (city, timestamp)
        for city in ("Zell", "ashby", None)
        for timestamp in timestamps
    ]
    rows = [
        reading(timestamp, float(position), city=city)
        for position, (city, timestamp) in enumerate(sort_keys, 1)
    ]
    holidays_df = create_holiday_df(
        session, holiday("2015-01-01", "Early"), holiday("2021-01-01", "Late")
    )
    exports.export_endpoints(
        create_weather_df(session, *random.Random(1).sample(rows, len(rows))),
        holidays_df,
        str(tmp_path),
    )

    responses = {}
    for name in exports.SORTED_ENDPOINTS:
        responses[name] = (
            exports.endpoint_response(session, str(tmp_path), name)
            .toArrow()
            .sort_by("position")
        )
        numbered_records = [
            (position, json.loads(record))
            for position, record in collect_rows(responses[name], "position", "record")
        ]
        assert numbered_records == list(
            enumerate(read_endpoint_records(tmp_path / name), 1)
        )
    assert [
        record["max_temp"] for record in read_endpoint_records(tmp_path / "timeline")
    ] == list(range(1, len(rows) + 1))
    assert collect_rows(responses["per_holiday"], "city", "row_label", "sort_value")[
        :2
    ] == [
        ("Zell", None, 65.5),
        ("Zell", None, 5.5),
    ]
    assert collect_values(responses["yearly"], "row_label")[5:9] == [
        "2020",
        "2021",
        None,
        "2015",
    ]


def test_unknown_endpoint_error_lists_valid_endpoints(spark, tmp_path):
    with pytest.raises(
        ValueError, match="Unknown endpoint: hourly. Known: summary, per_holiday"
    ):
        exports.export_endpoints(
            create_weather_df(spark),
            create_holiday_df(spark),
            str(tmp_path),
            ["summary", "hourly"],
        )
    assert not any(tmp_path.iterdir())


@pytest.fixture
def endpoint_data(tmp_path_factory, tmp_path, monkeypatch) -> str:
    """Return a data directory with 336 daily readings and redirect endpoint exports to ``tmp_path``."""
    monkeypatch.setattr(queries, "scratch_path", lambda *_: str(tmp_path))
    weather = [
        reading(f"2021-{month:02}-{day:02}", city=SPECIAL_CHARS_CITY)
        for day in range(1, 29)
        for month in range(1, 13)
    ]
    return write_tables(
        tmp_path_factory.mktemp("days"),
        bronze_weather=weather,
        bronze_holidays=[holiday("2021-01-01")],
    )


def read_decompressed_bytes(endpoint_dir: Path) -> bytes:
    return b"".join(
        gzip.decompress(path.read_bytes())
        for path in sorted(endpoint_dir.glob("*.json.gz"))
    )


def test_response_positions_match_decompressed_line_order(
    spark, endpoint_data, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timeline_df = queries.json_endpoint_responses(session, endpoint_data).filter(
        "endpoint = 'timeline'"
    )
    response = timeline_df.toArrow().sort_by("position")
    lines = read_decompressed_bytes(tmp_path / "timeline").decode().splitlines()
    assert len(lines) == 336 and collect_rows(response, "position", "record") == list(
        enumerate(lines, 1)
    )
    assert collect_values(response, "row_label") == sorted(
        collect_values(response, "row_label")
    )


def test_export_job_preserves_records_with_tenfold_compression(
    spark, endpoint_data, tmp_path
):
    assert ("timeline", 336, 1, 0) in collect_rows(
        queries.json_endpoint_export(spark, endpoint_data)
    )
    exports.export_endpoints(
        *queries.read_raw_tables(spark, endpoint_data),
        str(tmp_path / "plain"),
        ["timeline"],
    )
    decompressed = read_decompressed_bytes(tmp_path / "timeline")
    assert list(map(json.loads, decompressed.splitlines())) == read_endpoint_records(
        tmp_path / "plain" / "timeline"
    )
    assert 10 * sum(
        path.stat().st_size for path in (tmp_path / "timeline").glob("part-*")
    ) < len(decompressed)
