"""Synthetic edge-case data for a small sensor fleet, including deliberately corrupted messages.

The data is skewed: one sensor has a third of the rows. Timestamps fall on a coarse grid with
microsecond jitter, so that ties and exact boundary values are common.
"""

import json
import math
import random
from datetime import datetime, timedelta

from sondeline import schemas
from tests.support import at, make_payload

BUSY_SENSOR = 7
SENSOR_LOCATIONS = {
    BUSY_SENSOR: (10.0, 10.0),
    -3: (11.0, 10.0),
    0: (11.6, 10.8),
    1: (10.0, 10.0),
    2: (10.0, 10.0),
    3: (10.0, 10.0),
    4: (10.0, 10.0),
    5: (100.0, 0.0),
    6: (-0.5, -0.25),
    8: (0.25, 0.25),
    9: (1e7, -1e7),
    2**40: (55.0, 100.0),
}
OUTAGE = (at(-5_400), at(-5_220))
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 40, 30)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_STATUSES = (
    "Warning",
    " malfunction ",
    "warning\t",
    "",
    "ｗａｒｎｉｎｇ",
    "x" * 21,
    "é" * 20,
)
DEVICE_TYPES = ("probe", "probe", "probe", "Probe ", "", None, "météo", "🌡" * 50)
MALFORMED_PAYLOADS = (
    None,
    b"",
    b" \n",
    b"link up",
    b"[]",
    b"42",
    b"null",
    b"{}",
    b"\x9c\xff{",
    b"{'sensor_id': 1}",
)
EDGE_CASE_TIMESTAMPS = (
    "2025-05-14T02:00:07",
    "2025-05-14T02:00:07.5",
    "2025-05-14T02:00:07.1234567",
    "2025-05-14T02:00:07.125Z",
    "2025-05-14T02:00:07.125\n",
    "2025-05-14 02:00:07.125",
    "2025-02-30T02:00:07.125",
    "2025-05-14T24:00:00.0",
    "2000-01-01T00:00:00.000000",
    1747188034,
)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each table, keyed by table name."""
    rng = random.Random(seed)
    readings = _with_duplicates(
        rng, [_generate_reading(rng, -9_000, 60) for _ in range(2_400)]
    )
    for outlier in readings[::97]:
        outlier.update(pressure=0.0)
    windows = [_generate_window(rng) for _ in range(1_200)]
    windows = [
        window
        for window in windows
        if not OUTAGE[0] <= window["window_start"] < OUTAGE[1]
    ]
    samples = [_generate_reading(rng, 7_200, 8_400) for _ in range(400)]
    for sample in samples[::9]:
        sample.update(
            status=rng.choice((None, *EDGE_CASE_STATUSES)),
            device_type=rng.choice(("d" * 51, 'q"\\\n')),
        )
        sample.update(
            humidity=rng.choice((50.125, 50.375, 50.12449)),
            battery_level=rng.choice((-1.0, 5.0, 101.0)),
        )
    samples[1].update(timestamp=PRE_EPOCH_TIME, sensor_id=BUSY_SENSOR)
    return {
        "sensor_data": [{**row, "id": 3 * i - 100} for i, row in enumerate(readings)],
        "sensor_data_agg": _with_duplicates(rng, windows),
        "device_samples": _with_duplicates(rng, samples),
        "topic_messages": _generate_messages(rng),
        "dashboard_requests": [_generate_request(rng, i) for i in range(200)],
        "sensor_colors": [
            {"sensor_id": i, "color": f"#00ff{i:02d}"} for i in (0, BUSY_SENSOR, 99)
        ],
    }


def _random_time(rng: random.Random, start_seconds: int, end_seconds: int) -> datetime:
    return at(rng.randrange(start_seconds, end_seconds + 1, 30)) + timedelta(
        microseconds=rng.choice((0, 0, 0, 1, -1, 500_000))
    )


def _random_sensor_id(rng: random.Random) -> int:
    return BUSY_SENSOR if rng.random() < 1 / 3 else rng.choice(list(SENSOR_LOCATIONS))


def _generate_reading(rng: random.Random, start_seconds: int, end_seconds: int) -> dict:
    sensor_id = _random_sensor_id(rng)
    event_time = _random_time(rng, start_seconds, end_seconds)
    elapsed_hours = (event_time - at(start_seconds)) / timedelta(hours=1)
    status = rng.choices(
        ("normal", "warning", "malfunction", "Warning"), (12, 4, 3, 1)
    )[0]
    x, y = SENSOR_LOCATIONS[sensor_id]
    row = {
        "timestamp": datetime(2000, 1, 1) if rng.random() < 0.005 else event_time,
        "sensor_id": sensor_id,
        "device_type": rng.choice(DEVICE_TYPES),
        "temperature": (
            20.1
            if sensor_id == 1
            else rng.choice((20.0, 20.25, 20.45)) + 5 * (status == "warning")
        ),
        "humidity": 55.1 if sensor_id == 2 else round(rng.uniform(40, 60), 2),
        "pressure": 1000.005 + (rng.random() < 0.05),
        "co2_level": (
            None
            if sensor_id == 3
            else rng.choice((400.5, 410.0)) + 200 * (status == "warning")
        ),
        "battery_level": (
            50.1
            if sensor_id == 4
            else round(40 - 30 * elapsed_hours % 39 + rng.random(), 2)
        ),
        "status": "malfunction" if sensor_id == 5 else status,
        "location_x": x + 3 * (sensor_id == BUSY_SENSOR and 1 < elapsed_hours < 1.5),
        "location_y": y,
    }
    return _inject_invalid_values(
        rng, row, ("timestamp", "sensor_id"), (*schemas.MEASURES, *schemas.LOCATION)
    )


def _generate_window(rng: random.Random) -> dict:
    reading = _generate_reading(rng, 0, 7_200)
    start = at(60 * rng.randrange(-200, 2) + rng.choice((0,) * 20 + (30,)))
    return {
        "window_start": start,
        "window_end": start + timedelta(minutes=1),
        "sensor_id": reading["sensor_id"],
        **{name: reading[measure] for name, measure in schemas.WINDOW_MEANS.items()},
        "warning_count": (
            0 if reading["sensor_id"] in (8, 9) else rng.choice((0, 0, 1, 2))
        ),
        "malfunction_count": rng.choice((0, 0, 0, 1)),
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    messages = []
    for _ in range(1_500):
        reading = _generate_reading(rng, -120, 5_400)
        broker_time = max(reading["timestamp"] or at(600), at(-120)).replace(
            microsecond=0
        )
        messages.append((broker_time, _generate_payload(rng, reading)))
    delays = (0, 0, 0, 30, 30, -60, 120, 150, 600)
    arrivals = [
        (broker_time + timedelta(seconds=rng.choice(delays)), value)
        for broker_time, value in _with_duplicates(rng, messages)
    ]
    arrivals.append(
        (
            at(60),
            make_payload(
                (PRE_EPOCH_TIME - at(0)).total_seconds(), BUSY_SENSOR, temperature=-3.5
            ),
        )
    )
    return [
        {
            "topic_partition": i % 3,
            "topic_offset": i // 3,
            "broker_time": broker_time,
            "value": value,
        }
        for i, (broker_time, value) in enumerate(arrivals)
    ]


def _generate_payload(rng: random.Random, reading: dict) -> bytes | None:
    event_time = reading["timestamp"]
    fields = {
        **reading,
        "timestamp": event_time and event_time.isoformat(timespec="microseconds"),
    }
    edge_case_overrides = (
        {"timestamp": rng.choice(EDGE_CASE_TIMESTAMPS)},
        {"sensor_id": rng.choice(("7", 7.0, True, [7], 2**70))},
        {"status": rng.choice((None, 5, *EDGE_CASE_STATUSES))},
        {"device_type": rng.choice(("d" * 51, 12, True, ["a", 1], {"model": "m"}))},
        {"co2_level": rng.choice(("400", "NaN", [400], {"v": 400}, False, 2_000))},
        {"link": {"status": "warning", "sensor_id": 0}, "Status": "warning"},
    )
    fields |= rng.choice(edge_case_overrides) if rng.random() < 0.25 else {}
    payload = json.dumps(
        fields, indent=rng.choice((None, None, 1)), ensure_ascii=rng.random() < 0.5
    ).encode()
    corrupted = (
        payload[: rng.randrange(len(payload))],
        payload + b" x",
        payload * 2,
        payload.replace(b"_type", b"\xff"),
    )
    return (
        rng.choice(MALFORMED_PAYLOADS + corrupted) if rng.random() < 0.05 else payload
    )


def _generate_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "requested_at": _random_time(rng, -9_300, 300),
        "sensor_id": rng.choice(
            (
                None,
                None,
                99,
                _random_sensor_id(rng),
                _random_sensor_id(rng),
                _random_sensor_id(rng),
            )
        ),
        "range_minutes": rng.choice((-1, 0, 1, 2, 10, 10, 60, 61, 200)),
        "refresh_seconds": 2,
    }


def _inject_invalid_values(
    rng: random.Random,
    row: dict,
    key_columns: tuple[str, ...],
    numeric_columns: tuple[str, ...],
) -> dict:
    null_keys = {name: None for name in key_columns if rng.random() < 0.03}
    return (
        row
        | null_keys
        | {
            name: rng.choice(EDGE_CASE_NUMBERS)
            for name in numeric_columns
            if rng.random() < 0.04
        }
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    rng.shuffle(all_rows)
    return all_rows
