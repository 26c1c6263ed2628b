"""Render the headline metrics of each city's report as one-sentence findings."""

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import decimal_text, phrase
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import union_all
from skyledger.reports import cities
from skyledger.storage.scratch import materialize

# One template per finding. Placeholders name a column and an optional formatter; all but `subject` go into `figures`.
_SENTENCE_TEMPLATES = {
    "overall": "Holidays are {subject} than regular days, by {temp_gap:tenths}°C and {precip_gap:tenths} mm a day, "
    "over {holiday_days} holidays and {regular_days:thousands} regular days in {years_covered:tenths} years.",
    "rain": "Holidays are {subject}: it rains on {pct_rainy_holiday:whole}% of them "
    "and on {pct_rainy_regular:whole}% of regular days.",
    "best_holiday": "{subject} is the warmest holiday, with a mean high of {avg_max:tenths}°C "
    "and a record of {hottest:tenths}°C.",
    "coldest_holiday": "{subject} is the coldest holiday, with a mean high of {avg_max:tenths}°C "
    "and a record low of {coldest:tenths}°C.",
    "hottest_year": "{subject} was the hottest year, with a mean high of {avg_max:tenths}°C.",
    "wettest_year": "{subject} was the wettest year, with {total_precip:whole} mm of rain in {num_days} days.",
    "wettest": "The wettest holiday was {subject} on {date_key}, with {score:tenths} mm.",
    "hot_dry": "The hottest holiday without rain was {subject} on {date_key}, at {score:tenths}°C.",
}

_FORMATTERS = {
    "": lambda value: value.cast("string"),
    "thousands": lambda value: F.format_number(value, 0),
    "whole": lambda value: decimal_text(value, 0),
    "tenths": decimal_text,
}


def _build_finding(name: str, condition: Column | bool = True) -> Column:
    """Build a finding struct. Its sentence is null if any metric is null or `condition` does not hold."""
    parts, metrics = [], []
    for literal_text, column, format_spec, _ in Formatter().parse(
        _SENTENCE_TEMPLATES[name]
    ):
        parts += (
            [literal_text, _FORMATTERS[format_spec](F.col(column))]
            if column
            else [literal_text]
        )
        if column and column != "subject":
            metrics.append(parts[-1])
    sentence = F.when(F.lit(condition), phrase(*parts)).alias("sentence")
    return F.struct(
        F.lit(name).alias("finding"),
        F.concat_ws("|", *metrics).alias("figures"),
        sentence,
    )


def _explode_findings(
    df: DataFrame, subject: Column | str, *findings: Column
) -> DataFrame:
    subject = F.col(subject).cast("string") if isinstance(subject, str) else subject
    exploded = df.withColumn("subject", subject).select(
        "city", "subject", F.inline(F.array(*findings))
    )
    return exploded.filter("sentence IS NOT NULL").select(
        "city", "finding", "subject", "figures", "sentence"
    )


def key_findings(fact: DataFrame, holiday_fact: DataFrame | None = None) -> DataFrame:
    """Return one row per city and `finding`, with its `subject`, pipe-delimited `figures` and `sentence`.

    Metrics are rounded from their exact values, and findings with a null metric are omitted. `holiday_fact` is an
    optional, cheaper source for the fact table's holiday rows.
    """
    holiday_rows = (fact if holiday_fact is None else holiday_fact).filter("is_holiday")
    subtotals, holidays = run_concurrently(
        fact.sparkSession, materialize, [cities.city_totals(fact), holiday_rows]
    )
    kpis = cities.exact_kpis(subtotals).withColumns(
        {"temp_gap": F.abs("temp_diff"), "precip_gap": F.abs("precip_diff")}
    )
    holiday_findings = (
        _build_finding(f"{kind}_holiday", F.col(f"is_{kind}"))
        for kind in ("best", "coldest")
    )
    year_findings = (
        _build_finding(f"{kind}_year", F.col(f"is_{kind}"))
        for kind in ("hottest", "wettest")
    )
    record_findings = (
        _build_finding(name, F.col("list_name") == name)
        for name in ("wettest", "hot_dry")
    )
    return union_all(
        [
            _explode_findings(
                kpis,
                F.concat_ws(" and ", "temp_label", "precip_label"),
                _build_finding("overall"),
            ),
            _explode_findings(
                cities.exact_rain_compare(subtotals), "verdict", _build_finding("rain")
            ),
            _explode_findings(
                cities.exact_holiday_stats(holidays), "holiday_name", *holiday_findings
            ),
            _explode_findings(
                cities.exact_yearly_records(subtotals), "year", *year_findings
            ),
            _explode_findings(
                cities.record_rows(holidays, 1), "holiday_name", *record_findings
            ),
        ]
    )
