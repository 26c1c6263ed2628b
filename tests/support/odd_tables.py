"""Small input tables covering many edge cases. All data is synthetic, including the malformed responses."""

import random
from datetime import date, timedelta
from itertools import product
from math import inf, nan

from tests.support.rows import (
    configured,
    make_daily_weather_body,
    holiday,
    make_holiday_record,
    make_holiday_response,
    reading,
    make_weather_response,
)

# Includes a name shared by two countries, blank and quoted names, and two names that sort differently in UTF-16.
_PLACES = [
    ("Brindlemouth", "XA"),
    ("Brindlemouth", "XB"),
    (" Brindlemouth ", " xa"),
    ("BRINDLEMOUTH", "XA"),
    ("Kel'Ossua", "XA"),
    ("Kel'Ossua", None),
    ('Zoë, "the Port"', "XB"),
    ("Ａshby", "XC"),
    ("\U0001d538shby", "XD"),
    ("\tTabbed", "ALL"),
    ("  ", ""),
    ("Stateless", None),
    (None, "XA"),
]

# Boundary values for rounding, bucketing and overflow, plus null, NaN and infinities.
_TEMPERATURES = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    -0.04,
    0.05,
    1.005,
    2.675,
    -2.675,
    12.25,
    12.35,
    30.0,
    999.994,
    -999.995,
]
_RAINFALLS = [
    None,
    nan,
    inf,
    -inf,
    -1.0,
    0.0,
    0.0,
    0.0,
    0.004,
    0.005,
    5.0,
    5.01,
    9.996,
    10.0,
    20.0,
    9999.995,
]

# Dates around year boundaries, a leap day, a DST transition and the Unix epoch, with multi-year gaps.
_DAYS = [
    start_date + timedelta(days=offset)
    for start_date in (
        date(1969, 12, 30),
        date(2019, 2, 26),
        date(2020, 12, 29),
        date(2021, 3, 12),
        date(2024, 2, 27),
    )
    for offset in range(5)
]
_TIMES = ["00:00", "00:00", "00:00", "02:30", "23:59:59"]


def _make_weather_rows(
    seed: int, count: int, locations: list[tuple], load_dates: list[str]
) -> list[tuple]:
    choice = random.Random(seed).choice
    rows = [
        reading(
            f"{choice(_DAYS)} {choice(_TIMES)}" if index % 40 else None,
            choice(_TEMPERATURES),
            choice(_TEMPERATURES),
            choice(_RAINFALLS),
            *choice(locations),
            loaded=choice(load_dates),
        )
        for index in range(count)
    ]
    # Duplicate some rows, and add skew by repeating one row until it makes up about a third of the table.
    return rows + rows[::9] + [rows[1]] * (count // 2)


def _make_weather_updates() -> list[tuple]:
    """Build updates for existing and new locations, including many conflicting heavy rain readings on two holidays."""
    locations = [
        *_PLACES[:8],
        ("Newhaven", "XB"),
        ("Aldgate", "XE"),
        ("Newhaven", None),
    ]
    load_dates = ["2023-12-08", "2024-02-05", "2024-02-29"]
    rain_cases = product(
        ["2021-01-01", "2024-02-29"], [2.0, 10.0, 15.5, 25.0], load_dates
    )
    conflicting_rows = [
        reading(day, rain=rain, city="Kel'Ossua", loaded=load_date)
        for day, rain, load_date in rain_cases
    ]
    return _make_weather_rows(2, 300, locations, load_dates) + conflicting_rows


def _make_holiday_rows() -> list[tuple]:
    return [
        holiday("1970-01-01", "New Year"),
        holiday("2021-01-01", "New Year"),
        holiday("2021-01-01", "New Year"),
        holiday("2021-01-01", "New Year", loaded="2023-12-08"),
        holiday("2021-01-01 12:00", " Founders' Day ", types=None),
        holiday("2019-02-28", "Thaw", local="Tauwetter"),
        holiday("2024-02-29", "Thaw", local=""),
        holiday("2024-12-31", "Year's End"),
        holiday("2025-03-06", "Thaw", local=""),
        holiday("2025-07-01", "Midsummer"),
        holiday("2021-03-14", None, local="Nameless"),
        holiday("2020-12-31", "New Year", " xb "),
        holiday("2024-02-28", "灯籠の日", "XB"),
        holiday("2019-03-01", "Not a Holiday", "XC"),
        holiday("2021-03-13", "No Holiday", "ALL"),
        holiday("2021-03-15", "", ""),
        holiday("2019-02-27", "Padded", " xa"),
        holiday(None),
        holiday("2021-03-12", country=None),
    ]


def _make_weather_responses() -> list[tuple]:
    valid_body = make_daily_weather_body(
        "2019-02-27",
        "2019-02-28",
        "2021-01-01",
        "2021-01-01",
        "2024-02-29",
        "2024-03-01",
    )
    bodies_by_city = {
        1: [valid_body],
        2: [valid_body[:-5], "<html>Bad gateway</html>", valid_body],
        3: [make_daily_weather_body("2021-01-01", temperature_2m_min=[]), valid_body],
        4: [make_daily_weather_body()],
        5: ['{"daily": null}'],
        6: [None, "[]", "null"],
        7: [
            make_daily_weather_body(
                None,
                "2021-02-30",
                "21-03-14",
                "2021-3-14",
                "2021-03-14T00:00",
                "2021-03-14",
            )
        ],
        8: [
            make_daily_weather_body(
                *["2021-03-13"] * 6, precipitation_sum=[None, "2.5", True, [1], -3, 1e2]
            )
        ],
        9: ['{"daily": {"time": ["2020-12-31"], "temperature_2m_max": 4}}'],
        10: [valid_body + " and more", valid_body + valid_body, ""],
        11: ['{"daily": {"precipitation_sum": [1]}}'],
        12: ['{"daily": []}'],
        99: [valid_body],
    }
    responses = [
        make_weather_response(100 * city_id - attempt, city_id, body, attempt)
        for city_id, bodies in bodies_by_city.items()
        for attempt, body in enumerate(bodies, 1)
    ]
    return [
        *responses,
        make_weather_response(5000, 1, make_daily_weather_body("2020-01-01")),
        make_weather_response(1, 1, valid_body, status=429),
        make_weather_response(2, 7, valid_body, status=None),
    ]


def _make_holiday_responses() -> list[tuple]:
    edge_case_records = [
        make_holiday_record(
            "2021-01-01", "New Year", types=["Public", "Bank"], launchYear=1900
        ),
        make_holiday_record("2021-01-02", "Founders' Day", " xa ", types=[]),
        make_holiday_record("2021-02-30", 'Say "Cheese"\n', types="School"),
        make_holiday_record("2021-03-14", None, types=None, fixed=None),
        {},
    ]
    return [
        make_holiday_response(2, 2021, edge_case_records),
        make_holiday_response(3, 2021, [make_holiday_record("2021-06-01")]),
        make_holiday_response(1, 2021, '[{"date": "2021-05-01"}, {"date": "20'),
        make_holiday_response(4, 2019, [], status=404),
        make_holiday_response(5, 2020, []),
        make_holiday_response(6, 2020, [make_holiday_record("2020-12-30")]),
        make_holiday_response(7, 2022, '{"date": "2022-01-01"}'),
        make_holiday_response(8, 2023, [make_holiday_record("2023-01-01"), None]),
        make_holiday_response(9, 2023, [make_holiday_record("2023-01-01"), 7]),
        make_holiday_response(10, 2025, [make_holiday_record("2025-01-01")]),
        make_holiday_response(
            11, 2024, [make_holiday_record("2024-02-27", "灯籠の日", "XB")] * 2, "XB"
        ),
        make_holiday_response(
            12, 2020, [make_holiday_record("2020-12-31", country="XB")], "xb"
        ),
        make_holiday_response(13, 2021, None, "XB", status=None),
        make_holiday_response(
            14, 2021, [make_holiday_record("2021-01-01", country="ZZ")], "ZZ"
        ),
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    city_names = [
        "Brindlemouth",
        "Kel'Ossua",
        "Ragged",
        "Empty",
        "Hollow",
        "Down",
        " Brindlemouth ",
        "Oddment",
    ]
    return {
        "bronze_weather": _make_weather_rows(
            1, 500, _PLACES, ["2023-12-07", "2023-12-07", "2023-12-08"]
        ),
        "weather_updates": _make_weather_updates(),
        "bronze_holidays": _make_holiday_rows(),
        "weather_payloads": _make_weather_responses(),
        "holiday_payloads": _make_holiday_responses(),
        "city_config": [
            *(configured(city_id, name) for city_id, name in enumerate(city_names, 1)),
            *(
                configured(city_id, 'Zoë, "the Port"', " xb")
                for city_id in range(9, 14)
            ),
            configured(14, "\U0001d538shby", "XD"),
        ],
        "country_zones": [
            ("XA", "Etc/GMT+3", "Temperate"),
            ("XB", "Etc/GMT-8", "Tropical"),
        ],
    }
