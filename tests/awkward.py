"""Generate a small dataset dominated by edge cases. All data, including the corrupted text, is synthetic.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common. The data is also skewed:
one trip, rider, driver, location and timestamp each account for about a third of the events.
"""

import json
import random
import uuid
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.builders import write_parquet_file
from tripwright.sources.datasets import DATASET_SCHEMAS

# Search bounds, a Sunday night, a leap day, New York's DST transitions, and timestamps from misconfigured clocks.
_BASE_TIMESTAMPS = [
    datetime(2024, 1, 5),
    datetime(2024, 1, 14, 23),
    datetime(2024, 1, 24, 23),
    datetime(2024, 1, 30),
    datetime(2024, 2, 2, 23),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 10, 1, 30),
    datetime(2023, 11, 5, 0, 30),
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 30),
]
# Durations at the rules' thresholds, and a microsecond to either side.
_OFFSET_SECONDS = [0, 1e-6, 5, 30, 59.999999, 60, 450.25] + [
    seconds + epsilon for seconds in (900, 1800, 3600, 7200) for epsilon in (0, 1e-6)
]
# A town, the origin, both sides of the date line and both poles.
_VALID_COORDINATES = [
    (48.29, 16.37),
    (0.0, 0.0),
    (-41.0, 179.995),
    (-41.0, -180.0),
    (89.995, 10.0),
    (89.995, -170.0),
    (-90.0, 0.0),
]
_INVALID_COORDINATES = [
    (999.0, 1.0),
    (1.0, 540.0),
    (nan, 1.0),
    (1.0, -inf),
    (1e300, 0.0),
    (90.0000005, 0.0000015),
]
_ADDRESSES = ["Rail Hall", "RAIL  hall ", "Rail\nHall", "Rail\r\nHall\n\n", "", " "]
_ADDRESSES += ['Zum "Bären"\\', "霧舟坂 🚕", "é", "É"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2023-02-29",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00",
    "2024-01-05T10:00:60",
    "2024-01-05Z",
    " 2024-01-05",
    "2024-01-05\n",
    "2024-1-5",
    "2024-01-05T10:00:00.1234567",
]


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.trip_ids = [str(uuid.UUID(int=self.getrandbits(128))) for _ in range(260)]

    def hot(self, hot_value: object, other_value: object) -> object:
        return hot_value if self.random() < 1 / 3 else other_value

    def rarely(
        self, rare_values: list, default: object, probability: float = 0.04
    ) -> object:
        return self.choice(rare_values) if self.random() < probability else default

    def spelling(self, canonical: str) -> str:
        digits = canonical.replace("-", "")
        valid = [
            canonical.upper(),
            f"{{{canonical}}}",
            digits,
            "-".join(digits[i : i + 4] for i in range(0, 32, 4)),
        ]
        malformed = [
            "",
            "trip-7",
            f" {canonical}",
            f"{canonical}\n",
            f"{{{canonical}",
            canonical[:-1],
            f"{canonical}-",
        ]
        return self.rarely(malformed, self.rarely(valid, canonical, 0.1), 0.02)

    def time(self, base_time: datetime) -> datetime:
        return base_time + timedelta(seconds=self.choice(_OFFSET_SECONDS))

    def time_text(self, timestamp: datetime) -> str:
        text = timestamp.isoformat(self.choice("T ")) + self.choice(
            ["", "", "Z", "+02:00", "-07:30"]
        )
        return self.rarely(_INVALID_TIMESTAMPS, self.rarely([text[:10]], text), 0.02)

    def place(self) -> dict:
        lat, lon = self.choice(_VALID_COORDINATES)
        nearby = (lat + self.randint(-2, 2) / 100, lon + self.randint(-2, 2) / 100)
        lat, lon = self.rarely(
            _INVALID_COORDINATES, self.hot(_VALID_COORDINATES[0], nearby)
        )
        return {"lat": lat, "lon": lon, "address": self.choice(_ADDRESSES)}

    def events(self, count: int) -> list[dict]:
        events = []
        for _ in range(count):
            trip_index = self.hot(0, self.randrange(len(self.trip_ids)))
            event = {
                "trip_id": self.spelling(self.trip_ids[trip_index]),
                "rider_id": self.hot(
                    "shared", self.rarely(["", "a:b"], f"person-{trip_index // 9}")
                ),
                "driver_id": self.hot(
                    "shared", self.rarely(["", "Ä"], f"person-{trip_index // 14}")
                ),
                "timestamp": self.hot(
                    _BASE_TIMESTAMPS[3],
                    self.time(
                        _BASE_TIMESTAMPS[
                            trip_index * len(_BASE_TIMESTAMPS) // len(self.trip_ids)
                        ]
                    ),
                ),
                "location": self.place(),
                "status": self.choice(
                    ["completed", "cancelled", "cancelled", "in_progress", None]
                ),
                "checkpoint": self.choice(
                    [
                        "pickup",
                        "pickup",
                        "pickup",
                        "dropoff",
                        "dropoff",
                        "cancelled",
                        None,
                    ]
                ),
            }
            events.append(self.rarely(events or [event], event, 0.08))
        return events

    def stored(self, event_ids: list[int]) -> list[dict]:
        return [
            {
                "event_id": event_id,
                **event,
                "location_lat": lat,
                "location_lon": lon,
                "address": address,
            }
            for event_id, event in zip(
                event_ids, self.events(len(event_ids)), strict=True
            )
            for lat, lon, address in [event["location"].values()]
        ]

    def as_sent(self, event: dict) -> dict:
        invalid_overrides = [
            *({field: None} for field in event),
            *(
                {"location": {**event["location"], field: None}}
                for field in event["location"]
            ),
            {"status": "Completed"},
            {"status": "", "checkpoint": "detour"},
        ]
        return {
            **event,
            "timestamp": self.time_text(event["timestamp"]),
            **self.rarely(invalid_overrides, {}),
        }

    def line(self, event: dict) -> str:
        location = {
            **event["location"],
            "lat": self.choice([1, -2.5, 1e-7]),
            "lon": 0.1,
        }
        event = self.as_sent({**event, "location": location})
        overrides = [
            {"driver_id": 17},
            {"rider_id": 1.0},
            {"rider_id": True},
            {"status": ["completed"]},
            {"location": json.dumps(event["location"])},
            {"location": {"lat": "1.5", "lon": 2, "address": "x"}},
            {"location": {"lat": 1.5, "lon": 2, "address": -12}},
            {"location": None, "Location": event["location"]},
            {"extra": {"trip_id": 5}},
        ]
        text = json.dumps(
            {**event, **self.rarely(overrides, {}, 0.3)},
            ensure_ascii=self.random() < 0.5,
        )
        edge_case_lines = ["", "  ", "null", "{}", "7"]
        edge_case_lines += [
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            f"  {text} ",
            repr(event),
        ]
        return self.rarely(edge_case_lines, text, 0.25)

    def trip(self, trip_id: str | None) -> dict:
        base_time = self.choice(_BASE_TIMESTAMPS)
        start, end = self.place(), self.place()
        edge_case_arrays = [
            None,
            [],
            [None],
            [None, start, start],
            [{"lat": None, "lon": None, "address": None}, end],
        ]
        return {
            "trip_id": trip_id,
            "start_time": self.hot(_BASE_TIMESTAMPS[0], self.time(base_time)),
            "end_time": self.rarely(
                [None, _BASE_TIMESTAMPS[8], datetime(2070, 1, 1)],
                self.time(base_time),
                0.1,
            ),
            "pickup": self.rarely(edge_case_arrays, [start, None], 0.2),
            "dropoff": self.rarely(edge_case_arrays, [None, end], 0.2),
            "distance_km": self.choice(
                [None, 0.2, 2.5, 3.5, 10.0, 19.49, 19.5, 20.0, 20.5, 20.51, 25.0]
            ),
            "status": self.choice(
                ["completed"] * 3 + ["cancelled", "started", "Started", "all", None]
            ),
            "route": self.rarely(edge_case_arrays, [start, end], 0.2),
        }

    def request(self, request_id: int) -> dict:
        bounds = [
            self.hot(
                self.choice([None, ""]),
                self.time_text(self.time(self.choice(_BASE_TIMESTAMPS))),
            )
            for _ in range(2)
        ]
        return {
            "request_id": request_id,
            "start_time": bounds[0],
            "end_time": bounds[1],
            "distance_eq": self.choice(
                [None, None, 0.0, -0.0, 2.0, 3.0, 4.0, 20.0, 20.5, -1.0]
            ),
            "number_of_trips": self.choice([None, None, 0, 1, 3, 40, -1, 2**31 - 1]),
        }


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in DATASET_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write all tables with edge-case rows to ``output_dir`` and return its path."""
    generator = _RandomDataGenerator(seed)
    event_ids = generator.sample(range(-50, 5000), 900)
    archived_events = [
        {**row, "status": generator.rarely(["aborted", "no_show"], row["status"])}
        for row in generator.stored(event_ids[680:])
    ]
    incoming_trips = [
        {
            "write_id": write_id,
            **generator.trip(
                generator.rarely(
                    [None], generator.spelling(generator.choice(generator.trip_ids))
                )
            ),
        }
        for write_id in generator.sample(range(1000), 150)
    ]
    incoming_trips = [
        {**row, "start_time": generator.rarely([None], row["start_time"])}
        for row in incoming_trips
    ]
    stored_trip_ids = generator.trip_ids[150:] + [
        str(uuid.UUID(int=generator.getrandbits(128))) for _ in range(1100)
    ]
    feed = zip(generator.sample(range(2000), 450), generator.events(450), strict=True)
    return _write_tables(
        output_dir,
        {
            "event_feed": [
                {
                    "feed_id": feed_id,
                    "batch_id": generator.hot(40, generator.randrange(90)),
                    **generator.as_sent(event),
                }
                for feed_id, event in feed
            ],
            "event_lines": [
                {"line_id": line_id, "raw_line": generator.line(event)}
                for line_id, event in enumerate(generator.events(300))
            ],
            "staged_events": generator.stored(event_ids[:700]),
            "archived_events": archived_events,
            "trip_tracker": [
                {
                    "trip_id": trip_id,
                    "is_complete": generator.choice([True, True, False, None]),
                    "flushed_at": generator.choice(
                        [None, None, _BASE_TIMESTAMPS[3], _BASE_TIMESTAMPS[5]]
                    ),
                }
                for trip_id in generator.sample(generator.trip_ids, 130)
                + stored_trip_ids[-5:]
            ],
            "trips": [generator.trip(trip_id) for trip_id in stored_trip_ids],
            "incoming_trips": incoming_trips
            + incoming_trips[:15]
            + [row | {"write_id": ~row["write_id"]} for row in incoming_trips[:9]],
            "search_requests": [
                generator.request(request_id) for request_id in range(250)
            ],
        },
    )


def write_empty_dataset(output_dir: Path) -> str:
    """Write all tables with no rows to ``output_dir`` and return its path."""
    return _write_tables(output_dir, {})
