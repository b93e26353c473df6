"""Generate a small synthetic snapshot of mostly edge-case rows, including deliberately malformed text.

Values are sampled from short lists so that ties, duplicates and shared keys occur in every combination.
"""

import json
import random
from collections.abc import Iterator, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger import schemas
from tests.builders import make_arrow_table, at_hour, reading

_COORDINATES = [
    (10.0, 20.0),
    (10.01, 20.01),
    (10.02, 20.03),
    (-0.5, -0.5),
    (0.0, 179.995),
    (0.001, -179.995),
    (90.0, 0.0),
    (89.99, 135.0),
    (95.0, 200.0),
    (None, 20.0),
    (None, None),
]
_CITIES = [
    "Aldby",
    " aldby ",
    "Ålby",
    "Ålby",
    "ÅLBY",
    "",
    'O"Neil, Upper',
    "\U0001f327",
    "Ａ",
    None,
]
_COUNTRIES = ["Norland", "norland", "", None]
_CONDITIONS = [
    "Clear",
    "clear ",
    " CLEAR",
    "Rain",
    "\tRain",
    " ",
    "",
    "\U0001f327",
    "Ａ",
    None,
]
_SUN_TIMES = [
    "06:05 AM",
    "12:00 AM",
    "12:30 PM",
    "06:10 PM",
    "6:05 AM",
    "00:10 AM",
    "06:05 am",
    "No sunrise",
    None,
]

# Includes a leap day, both DST transitions in the test session's time zone, and a pre-epoch date.
_EDGE_CASE_DATES = [
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(2025, 2, 28),
    date(2025, 3, 9),
    date(2025, 11, 2),
]
_RECENT_DATES = [
    date(2025, 11, 30),
    date(2025, 12, 1),
    date(2025, 12, 14),
    date(2025, 12, 15),
    date(2025, 12, 22),
]
_MISTYPED_DATES = [date(202, 12, 22), date(1582, 10, 10), date(9999, 12, 1)]
_HOURS = [0, 1, 2, 2.5, 3, 9, 10 + 1 / 7200, 17, 23, 25]
_TEMPS = [-99.9, -3.5, 0.0, 10.0, 10.0, 35.0, 61.0, None]
_LOAD_TIMESTAMPS = [
    datetime(2025, 12, 16, 1),
    datetime(2025, 12, 16, 1, 0, 0, 1),
    datetime(2025, 12, 22, 1),
]

_UNPARSEABLE_VALUES = [
    "n/a",
    "",
    "70%",
    "1d",
    " 5",
    "2025-13-45",
    "2025-02-30",
    True,
    {"value": 1},
    [1],
]
_NON_DOCUMENT_JSON = [
    "null",
    "7",
    '"text"',
    "{}",
    '{"error": {"code": 1006}}',
    '{"location": 1}',
    '{"Location": {}}',
]
_MALFORMED_JSON = [
    "",
    " ",
    '{"location": {"name": "Ald',
    "<html>Bad Gateway</html>",
    '{"a": 1} {"a": 2}',
    "[1] x",
    "1, 2",
]


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> Path:
    """Write the eight snapshot tables to ``folder`` and return its path."""
    generator = _SnapshotGenerator(seed)
    tables = {
        "weather_silver": (
            schemas.SILVER,
            [
                *generator.with_copies(generator.scattered_readings()),
                *generator.long_series(),
            ],
        ),
        "weather_bronze": (
            schemas.BRONZE_TEXT,
            generator.with_copies(generator.bronze_rows()),
        ),
        "stage_files": (schemas.STAGE_FILES, generator.stage_files()),
        "extract_configs": (schemas.EXTRACT_CONFIGS, generator.configs()),
        "api_responses": (
            schemas.API_RESPONSES,
            generator.with_copies(generator.responses()),
        ),
        "task_runs": (schemas.TASK_RUNS, generator.task_runs()),
        "date_filters": (schemas.DATE_FILTERS, generator.date_filters()),
        "api_replies": (schemas.API_REPLIES, generator.replies()),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, generator.shuffled(rows)),
            folder / f"{name}.parquet",
        )
    return folder


class _SnapshotGenerator(random.Random):
    def shuffled(self, rows: Iterator[dict]) -> list[dict]:
        return sorted(rows, key=lambda _: self.random())

    def with_copies(self, rows: Iterator[dict]) -> list[dict]:
        return [row for row in rows for _ in range(self.choice([1, 1, 1, 3]))]

    def mostly(
        self, default: object, alternatives: Sequence, alternative_prob: float = 0.1
    ) -> object:
        return (
            self.choice(alternatives) if self.random() < alternative_prob else default
        )

    def scattered_readings(self) -> Iterator[dict]:
        for _ in range(900):
            lat, lon = self.choice(_COORDINATES)
            yield reading(
                self.mostly(self.choice(_HOURS), [None]),
                self.mostly(
                    self.choice(_EDGE_CASE_DATES + _RECENT_DATES[:-1]),
                    [None, None, *_MISTYPED_DATES],
                    0.2,
                ),
                lat=lat,
                lon=lon,
                city=self.choice(_CITIES),
                country=self.choice(_COUNTRIES),
                sunrise=self.mostly("06:05 AM", _SUN_TIMES, 0.5),
                sunset=self.mostly("05:00 PM", _SUN_TIMES, 0.5),
                avg_daily_temp=self.choice(_TEMPS),
                avg_daily_humidity=self.choice([0, 61, None]),
                daily_uv=self.choice([0.0, 3.0, None]),
                condition=self.choice(_CONDITIONS),
                hourly_temp=self.choice(_TEMPS),
                hourly_humidity=self.choice([-1, 60, 60, 100, 255, None]),
                updated_at=self.choice(_LOAD_TIMESTAMPS),
            )

    def long_series(self) -> Iterator[dict]:
        """Yield over a year of readings for one location, with gaps, a heat wave and complete days with a spike."""
        location = {"lat": -33.0, "lon": 151.0, "city": "Longreach"}
        for day_offset in self.sample(range(400), 250):
            temp = self.gauss(30, 5)
            day = date(2024, 11, 1) + timedelta(days=day_offset)
            yield reading(
                12, day, avg_daily_temp=round(temp, 1), hourly_temp=temp + 5, **location
            )
        for day in (date(2025, 10, 1), date(2025, 10, 30)):
            yield from (
                reading(hour, day, hourly_temp=11.5, **location)
                for hour in [*range(24), *[4] * 11]
            )
        yield reading(4, date(2025, 10, 1), hourly_temp=101.5, **location)

    def value(self, default: object, dirty: bool) -> object:
        return (
            self.mostly(
                default,
                [None, str(default), *(_UNPARSEABLE_VALUES if dirty else [])],
                0.15,
            )
            if default
            else default
        )

    def hour_element(self, day: date, dirty: bool) -> object:
        time = at_hour(self.choice(_HOURS), day)
        element = {
            "time": self.value(
                time.isoformat(
                    " ", "minutes" if time.microsecond == 0 else "milliseconds"
                ),
                dirty,
            ),
            "temp_c": self.value(self.choice(_TEMPS), dirty),
            "humidity": self.value(self.choice([60, 60, 59.5, -0.5]), dirty),
            "condition": self.mostly(
                {"text": self.choice([*_CONDITIONS, 5, ["a"]])}, ["Clear", None]
            ),
            "wind_kph": self.value(self.choice([7.5, 8]), dirty),
            "precip_mm": self.value(self.choice([0.5, 1.5]), dirty),
        }
        return self.mostly(element, [None, 5, [], {}])

    def forecast_day(self, dirty: bool) -> object:
        day = self.mostly(
            self.choice(_RECENT_DATES + _EDGE_CASE_DATES[3:]), _MISTYPED_DATES
        )
        payload = {
            "date": self.value(str(day), dirty),
            "astro": self.mostly(
                {"sunrise": self.choice(_SUN_TIMES), "sunset": "06:10 PM"},
                [None, "dark"],
            ),
            "day": {
                "avgtemp_c": self.value(11.5, dirty),
                "avghumidity": self.value(70.5, dirty),
                "UV": 3,
            },
            "hour": self.mostly(
                [self.hour_element(day, dirty) for _ in range(8)],
                [None, [], "none", {"time": 1}],
            ),
        }
        return self.mostly(payload, [None, "day"], 0.05)

    def document(self, dirty: bool = True) -> str:
        lat, lon = self.choice(_COORDINATES[:4] + _COORDINATES[-2:])
        name = self.choice([*_CITIES, 12])
        location = {
            "name": name,
            "country": "Norland",
            "lat": self.value(lat, dirty),
            "lon": lon,
        }
        days = [self.forecast_day(dirty) for _ in range(self.choice([1, 1, 3]))]
        payload = {
            "location": self.mostly(location, [None, "Aldby", []]),
            "forecast": self.mostly(
                {"forecastday": days}, [None, {"forecastday": []}, {"forecastday": 3}]
            ),
            "a.b[]": [[None, True]],
        }
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(self.choice(["", "\n\t "]) + text, _NON_DOCUMENT_JSON)

    def body(self) -> str:
        arrays = [
            "[]",
            " [ ]",
            f"\n[{self.document()}, 3, null, [], {self.document()}]",
        ]
        return self.mostly(self.document(), arrays * 2 + _MALFORMED_JSON, 0.35)

    def file_path(self) -> str:
        day = self.mostly(self.choice(_RECENT_DATES[-2:]), _MISTYPED_DATES)
        edge_case_folders = [
            "misc",
            "date=",
            f"date={day}x",
            f"date={day}/date=soon",
            "date=a%b c",
        ]
        edge_case_names = [
            "weather copy.json",
            "_hidden.json",
            f"date={day}.json",
            "é+#?.gz",
            "lång " * 50,
        ]
        folder = self.mostly(f"date={day}", edge_case_folders, 0.3)
        name = self.mostly(f"weather_{day}.json", edge_case_names, 0.3)
        return f"{self.prefix()}/{folder}/{name}"

    def prefix(self) -> str:
        return self.mostly(
            f"raw/loc={self.randrange(12)}",
            ["raw/loc=a:b", "raw/../up", "raw/[x]*", "raw//twice"],
            0.2,
        )

    def bronze_rows(self) -> Iterator[dict]:
        for _ in range(120):
            load_ts = self.choice(_LOAD_TIMESTAMPS)
            payload = self.mostly(
                self.document(dirty=load_ts != _LOAD_TIMESTAMPS[0]),
                [None, "[]", *_MALFORMED_JSON],
            )
            yield {
                "payload": payload,
                "source_file": self.file_path(),
                "load_ts": load_ts,
            }

    def stage_files(self) -> Iterator[dict]:
        modified_times = [
            *_LOAD_TIMESTAMPS,
            datetime(2025, 12, 22, 1, 0, 0, 1),
            datetime(2025, 12, 30),
        ]
        for path in sorted({self.file_path() for _ in range(200)}):
            yield {
                "file_path": path,
                "modified_at": self.choice(modified_times),
                "body": self.body(),
            }

    def configs(self) -> Iterator[dict]:
        for config_id in range(20):
            yield {
                "config_id": config_id,
                "location": self.choice(_CITIES[:-1]),
                "prefix": self.prefix(),
                "start_date": self.choice(_RECENT_DATES),
                "end_date": self.mostly(None, _RECENT_DATES, 0.5),
            }

    def responses(self) -> Iterator[dict]:
        for response_id in range(150):
            yield {
                "response_id": response_id,
                "request_id": self.randrange(60),
                "config_id": self.randrange(22),
                "target_date": self.choice(_RECENT_DATES[-3:]),
                "attempt": self.choice([1, 1, 2, 4]),
                "fetched_at": at_hour(
                    self.choice([0, 2, 2.25, 2.3, 23.99]), self.choice(_EDGE_CASE_DATES)
                ),
                "http_status": self.mostly(200, [None, 304, 400, 429, 501, 503], 0.4),
                "elapsed_ms": self.mostly(self.randrange(900), [None, 0]),
                "body": self.mostly(self.body(), [None]),
            }

    def replies(self) -> Iterator[dict]:
        for reply_id in range(200):
            yield {
                "reply_id": reply_id,
                "config_id": self.randrange(22),
                "target_date": self.choice(_RECENT_DATES[-2:]),
                "attempt": self.choice([1, 1, 2, 3, 4, 5]),
                "http_status": self.mostly(200, [None, 400, 429, 503], 0.6),
                "elapsed_ms": self.mostly(
                    self.randrange(900), [None, 10_000, 10_001], 0.3
                ),
                "body": self.mostly(self.body(), [None]),
            }

    def task_runs(self) -> Iterator[dict]:
        days = [*_EDGE_CASE_DATES, date(2025, 12, 25), date(2026, 1, 1)]
        for run_id in range(300):
            scheduled = at_hour(self.choice([1, 1, 2.5, 13]), self.choice(days))
            started = scheduled + timedelta(minutes=self.randrange(3))
            yield {
                "run_id": run_id,
                "graph_run_id": self.randrange(130),
                "database_name": self.choice(["north", "North", ""]),
                "task_name": self.mostly(
                    self.choice([schemas.BRONZE_TASK, schemas.SILVER_TASK]), ["tidy_up"]
                ),
                "run_state": self.mostly(
                    self.choice(["SUCCEEDED", "FAILED"]),
                    ["SKIPPED", "EXECUTING", "failed"],
                    0.2,
                ),
                "scheduled_time": scheduled,
                "started_at": self.mostly(started, [None]),
                "ended_at": self.mostly(
                    started + timedelta(seconds=self.choice([-1, 0, 30.25, 7200])),
                    [None],
                ),
                "rows_out": self.choice([0, 24, None]),
                "error_message": self.choice(
                    ["Out of time", "Line one\nline two", None]
                ),
            }

    def date_filters(self) -> Iterator[dict]:
        bounds = [
            *_EDGE_CASE_DATES,
            *_RECENT_DATES,
            date(1700, 1, 1),
            date(9999, 12, 31),
            None,
        ]
        for filter_id in range(40):
            yield {
                "filter_id": filter_id,
                "start_date": self.choice(bounds),
                "end_date": self.choice(bounds),
            }
