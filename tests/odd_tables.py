"""Small tables of edge-case rows. All data, including the corrupted lines and bytes, is synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 9, 5, 55, tzinfo=UTC)
START_S = int(START.timestamp())

EDGE_CASE_IDS = [
    *(
        "",
        " ",
        "sensor_1 ",
        "Sensor_1",
        "sensor_10",
        "sensorX1",
        "_lead",
        "a__b__",
        "___",
        "back\\slash",
        "null",
    ),
    *(
        "冷库_1",
        "🌡_2",
        "kühler",
        "kühler",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf\r",
        "#1",
        "it's",
    ),
]
EDGE_CASE_TEMPERATURES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    30.0,
    40.0,
    -127.0,
    85.0,
    1e7,
    1e-4,
    0.1 + 0.2,
]
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        ",",
        ",,",
        ",,,",
        "sensor_1",
        "sensor_1,5",
        "sensor_1,5,",
        "sensor_1,,5",
        ",5,5",
        "id,time,temperature",
    ),
    *(
        " sensor_1 ,\t7 , 31.5\x01",
        "sensor_1,+007,+.5",
        "sensor_1,-7,5.",
        "sensor_1,7,1e7",
        "sensor_1,7,2E23",
    ),
    *(
        "sensor_1,7,1e-4",
        "sensor_1,7,-0.0",
        "sensor_1,7,30",
        "sensor_1,7,1e999",
        "sensor_1,7,NaN",
    ),
    *(
        "sensor_1,7,1.5d",
        "sensor_1,7,0x1p3",
        "sensor_1,7,1_0",
        "sensor_1,7,.",
        "sensor_1,7,1e",
        "sensor_1,7.0,1",
    ),
    *(
        "sensor_1,٧,1",
        "sensor_1,7, 1",
        "sensor_1 ,7,1",
        "sensor_1,9223372036854775808,1",
        "sensor_1;7;1",
    ),
    *(
        "far,9223372036854775807,1",
        "sensor_1,7,1,extra",
        "sensor_1,7,1,,",
        "sensor_1,7,21.5°C",
        "sensor_1,1 2,3",
    ),
    *(
        '"sensor_1","7","2.5"',
        '"sensor_1"," 7 ",3.5',
        '"a,b",7,1',
        '"say ""hi""",7,1',
        '"",7,1',
        'mid"dle,7,1',
    ),
    *(
        '"sensor_1,7,1',
        '"sensor_1"x,7,1',
        'sensor_1,"7,1',
        "back\\slash,7,1",
        "#1,7,1",
        "x" * 5000 + ",7,1",
    ),
    "sensor_1,7,Infinity",
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"\xffsensor_1,7,1",
        b"cut\xe5\x86,7,1",
        b"half\xed\xa0\x80,7,1",
        b"long\xc0\xaf\xf0\x9f\x8c,7,1",
    ),
    *(
        b"sensor_1,7,1\n",
        b"sensor_1,7,2\r\n",
        b'"sensor_1","7","3"\n',
        b"two\nlines,7,1",
    ),
    b"sensor_1,7,1\nsensor_1,8,2",
]


class Reading(NamedTuple):
    seq: int
    id: str | None
    epoch_s: int | None
    temperature: float | None
    arrived_at: datetime


def readings(count: int = 600, seed: int = 1) -> list[Reading]:
    """Generate readings in arrival order with key skew, ties, duplicates, late rows, clock resets and invalid values."""
    rng = random.Random(seed)
    rows = []
    baselines = {}
    seq = -50
    arrived_at = START
    while len(rows) < count:
        seq += rng.choice([1, 1, 7, 1000])
        arrived_at += timedelta(
            milliseconds=rng.choice([0, 0, 250, 500, 1000, 2500])
            + 70_000 * (rng.random() < 0.005)
        )
        sensor = rng.choices(
            ["sensor_1", "sensor_2", "sensor_3", rng.choice(EDGE_CASE_IDS), None],
            [50, 20, 10, 18, 2],
        )[0]
        baselines[sensor] = round(
            baselines.get(sensor, 29.5) + rng.choice([-1.1, -0.4, 0, 0, 0.1, 0.4, 1.0]),
            1,
        )
        temperature = (
            rng.choice(EDGE_CASE_TEMPERATURES)
            if rng.random() < 0.1
            else baselines[sensor]
        )
        lag = rng.choices(
            [0, rng.randint(1, 20), rng.randint(55, 90), -15], [70, 15, 14, 1]
        )[0]
        epoch_s = rng.choices(
            [int(arrived_at.timestamp()) - lag, rng.randint(-20, 20), None], [95, 3, 2]
        )[0]
        is_duplicate = rows and rng.random() < 0.05
        fields = (
            rng.choice(rows)[1:4] if is_duplicate else (sensor, epoch_s, temperature)
        )
        rows.append(Reading(seq, *fields, arrived_at))
    return rows


def write_all(folder: Path, empty: bool = False) -> None:
    """Write every table to Parquet, with its rows in random order."""
    rng = random.Random(2)
    string = pa.string()
    long = pa.int64()
    double = pa.float64()
    binary = pa.binary()
    timestamp = pa.timestamp("us", "UTC")

    def write_table(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        shuffled = [] if empty else rng.sample(rows, len(rows))
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in shuffled], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")

    write_table(
        "readings",
        readings(),
        seq=long,
        id=string,
        epoch_s=long,
        temperature=double,
        arrived_at=timestamp,
    )
    write_table(
        "sensor_lines", _make_lines(rng), seq=long, line=string, arrived_at=timestamp
    )
    write_table(
        "feed_readings",
        _make_feed(rng),
        seq=long,
        id=string,
        epoch_ms=long,
        temperature=double,
        arrived_at=timestamp,
    )
    write_table(
        "topic_messages",
        _make_messages(rng),
        topic=string,
        partition_no=long,
        msg_offset=long,
        msg_key=binary,
        payload=binary,
        sent_at=timestamp,
    )
    offsets = [("consumer-group", "sensor", 0, 61), ("consumer-group", "sensor", 9, 5)]
    offsets += [("Consumer-group", "sensor", 1, 0), ("consumer-group", "other", 2, 0)]
    write_table(
        "group_offsets",
        offsets,
        group_id=string,
        topic=string,
        partition_no=long,
        next_offset=long,
    )
    stored_temperatures = [
        ("sensor_1", 99.0),
        ("sensor_2", None),
        ("sensor_3", math.nan),
    ]
    stored_temperatures += [("sensor_1 ", -5.0), ("", 29.0), ("old", None)]
    write_table("sensor_temp", stored_temperatures, id=string, temperature=double)
    doc_type = pa.struct({"sensor_id": string, "temp": string, "ts": string})
    write_table(
        "sensor_docs", _make_documents(), doc_id=string, doc_version=long, doc=doc_type
    )
    write_table("text_lines", _make_text_lines(rng), seq=long, line=string)
    write_table(
        "time_texts",
        _make_time_strings(),
        epoch_text=string,
        date_text=string,
        layout=string,
    )
    write_table(
        "events",
        _make_events(rng),
        event_id=long,
        user_id=long,
        event_type=string,
        value=double,
    )


def _make_lines(rng: random.Random) -> list[tuple]:
    rows = [
        row for row in readings(400, seed=3) if not {"\n", "\r"} & set(row.id or "")
    ]
    lines = [f"{row.id},{row.epoch_s},{row.temperature}" for row in rows]
    for index, line in zip(
        rng.sample(range(len(lines)), len(EDGE_CASE_LINES)), EDGE_CASE_LINES
    ):
        lines[index] = line
    return [(row.seq, line, row.arrived_at) for row, line in zip(rows, lines)]


def _make_feed(rng: random.Random) -> list[tuple]:
    non_null_rows = [row for row in readings(300, seed=4) if None not in row]
    return [
        row._replace(epoch_s=row.epoch_s * 1000 - rng.choice([0, 0, 1, 500]))
        for row in non_null_rows
    ]


def _make_messages(rng: random.Random) -> list[tuple]:
    payloads = [("sensor", line.encode()) for _, line, _ in _make_lines(rng)] + [
        ("sensor", payload) for payload in EDGE_CASE_PAYLOADS
    ]
    payloads += [
        (topic, b"sensor_1,7,99") for topic in ("Sensor", "sensor_staging", "other")
    ]
    rng.shuffle(payloads)
    return [
        (topic, n % 3, n // 3 * 2, None, payload, START)
        for n, (topic, payload) in enumerate(payloads)
    ]


def _make_documents() -> list[tuple]:
    def get_latest_event_time(sensor: str) -> int:
        return max(
            r.epoch_s
            for r in readings()
            if r.id == sensor and None not in r and math.isfinite(r.temperature)
        )

    versions = {
        "sensor_1": get_latest_event_time("sensor_1"),
        "sensor_2": get_latest_event_time("sensor_2") - 1,
        "sensor_3": 2**40,
        "old": -1,
    }
    return [
        (sensor, version, {"sensor_id": sensor, "temp": None, "ts": "stored"})
        for sensor, version in versions.items()
    ]


def _make_text_lines(rng: random.Random) -> list[tuple]:
    words = ["the"] * 9 + [
        "The",
        "the,",
        "",
        "",
        "a\tb",
        "no break",
        "传感器",
        "🌡",
        "é",
        "é",
        "x" * 300,
    ]
    lines = ["", " ", "   ", " lead", "trail  "]
    lines += [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(80)]
    return list(enumerate(lines + lines[:10]))


def _make_time_strings() -> list[tuple]:
    epochs = [
        None,
        "",
        "null",
        "NULL",
        "0",
        "-1",
        "+007",
        " 1",
        "1\n",
        "1.0",
        "١",
        "1741487400",
        "1741498200",
    ]
    epochs += [
        "253402300799",
        "253402300800",
        "-62135596800",
        "-62135596801",
        "-12219292801",
        "9" * 30,
    ]
    dates = [
        None,
        "",
        "2025-03-09 02:30:00",
        "2024-02-29--23",
        "2025/12/31 23:59",
        "1582-10-10",
        "1500-02-29",
    ]
    dates += [
        "2025-02-30",
        "0000-01-01",
        "0001-01-01",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-1-1",
    ]
    dates += [
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01 local",
        "٢٠٢٥-01-01",
        "1969-12-31 23:59:59",
        "2025-13-01",
    ]
    date_formats = [
        None,
        "",
        "yyyy",
        "yyyy-MM-dd HH:mm:ss",
        "yyyy-MM-dd--HH",
        "yyyy/MM/dd HH:mm",
        "yyyy-MM-dd",
    ]
    rows = [
        (epoch, date, date_format)
        for epoch, date in zip(epochs, dates, strict=True)
        for date_format in date_formats
    ]
    return rows + rows[:9]


def _make_events(rng: random.Random) -> list[tuple]:
    user_ids = [1, 1, 1, 2, 3, None]
    event_types = ["a", "A", "a ", "", "b", "c", None]
    values = [1.5, 2.5, -3.0, *EDGE_CASE_TEMPERATURES]
    return [
        (
            rng.randint(0, 30),
            rng.choice(user_ids),
            rng.choice(event_types),
            rng.choice(values),
        )
        for _ in range(200)
    ]
