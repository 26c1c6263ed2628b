"""Panels: the titled tables used in dashboards, saved questions and reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.operators.counting import union_all
from skyledger.operators.ranking import sort_keys

_COLUMNS_BY_TITLE = {
    "City": "city",
    "Country": "country_code",
    "Date": "date_key",
    "From": "first_date earliest_date",
    "To": "last_date latest_date",
    "Year": "year",
    "Years": "years_covered years_text",
    "Month": "month_name",
    "Month No.": "month",
    "Day Type": "day_type day_kind holiday_timing",
    "Holiday": "holiday_name",
    "List": "list_name",
    "Days": "num_days total_days total_days_text",
    "Regular Days": "non_holiday_days",
    "High (°C)": "temperature_2m_max max_temp_c",
    "Low (°C)": "temperature_2m_min",
    "Rain (mm)": "precipitation_sum precipitation_mm precip_mm",
    "Mean High (°C)": "avg_max avg_max_temp avg_max_temp_c",
    "Mean Low (°C)": "avg_min avg_min_temp avg_min_temp_c",
    "Mean Rain (mm)": "avg_precip avg_precip_mm avg_precipitation avg_precipitation_mm avg_daily_precip",
    "Total Rain (mm)": "total_precip total_precipitation total_precipitation_mm total_annual_precip",
    "Record High (°C)": "record_high hottest hottest_ever",
    "Record Low (°C)": "record_low coldest coldest_ever",
    "Rainy Days (%)": "pct_rainy",
    "Heavy Rain Days (%)": "pct_heavy_rain",
    "Holiday High (°C)": "holiday_max holiday_max_temp holiday_avg_max_temp avg_max_holiday temp_text",
    "Regular High (°C)": "regular_max regular_max_temp regular_avg_max_temp avg_max_regular",
    "Holiday Low (°C)": "avg_min_holiday",
    "Regular Low (°C)": "avg_min_regular",
    "Holiday Rain (mm)": "holiday_avg_precip avg_precip_holiday precip_text",
    "Regular Rain (mm)": "regular_avg_precip avg_precip_regular",
    "Rainy Holidays (%)": "holiday_pct_rainy pct_rainy_holiday",
    "Rainy Regular Days (%)": "regular_pct_rainy pct_rainy_regular",
    "Heavy Rain Holidays (%)": "pct_heavy_holiday",
    "Heavy Rain Regular Days (%)": "pct_heavy_regular",
    "High Difference (°C)": "temp_diff temp_delta_text",
    "Rain Difference (mm)": "precip_diff precip_delta_text",
    "Days Among the Hottest 5%": "top_5pct_hot_days",
    "Days Among the Coldest 5%": "bottom_5pct_cold_days",
}
_TITLES = {
    column: title
    for title, columns in _COLUMNS_BY_TITLE.items()
    for column in columns.split()
}


@dataclass(frozen=True)
class Panel:
    """A table with a title.

    The `label` columns identify each row, and all other numeric columns are metrics. Rows are sorted for display
    by `order`, which defaults to the label columns. `titles` overrides the default column headings.
    """

    title: str
    rows: DataFrame
    label: Sequence[str] = ()
    order: Sequence[str] = ()
    titles: Mapping[str, str] = field(default_factory=dict)

    def heading(self, column: str) -> str:
        return (
            self.titles.get(column)
            or _TITLES.get(column)
            or column.replace("_", " ").title()
        )

    def display(self) -> DataFrame:
        """Return the rows in display order with human-readable column headings."""
        order_by = sort_keys(self.order or self.label)
        df = self.rows.orderBy(*order_by) if order_by else self.rows
        return df.toDF(*map(self.heading, df.columns))

    def figures(self, id_columns: Sequence[str], unlabelled: str | None) -> DataFrame:
        """Unpivot to one row per metric: `id_columns` (null if missing), `row_label`, `metric` and `metric_value`."""
        numeric_columns = (
            column.name
            for column in self.rows.schema
            if isinstance(column.dataType, NumericType)
        )
        value_exprs = [
            F.col(name).cast("double").alias(name)
            for name in numeric_columns
            if name not in self.label
        ]
        id_exprs = (
            name if name in self.rows.columns else F.expr(f"string(NULL) AS {name}")
            for name in id_columns
        )
        label = self._row_label() if self.label else F.lit(unlabelled).cast("string")
        return self.rows.unpivot(
            [*id_exprs, label.alias("row_label")], value_exprs, "metric", "metric_value"
        )

    def _row_label(self) -> Column:
        return F.expr(" || '|' || ".join(f"string({name})" for name in self.label))


def unpivot_panels(
    panels: Mapping[int, Panel] | Mapping[str, Panel],
    key_column: str,
    id_columns: Sequence[str] = (),
    *,
    unlabelled: str | None = "",
) -> DataFrame:
    """Unpivot the metrics of all panels into one long-format table, where `key_column` identifies the source panel.

    A row's label is its label values joined with '|', or `unlabelled` if the panel has no label columns.
    """
    return union_all(
        panel.figures(id_columns, unlabelled).select(
            F.lit(panel_id).alias(key_column), "*"
        )
        for panel_id, panel in panels.items()
    )
