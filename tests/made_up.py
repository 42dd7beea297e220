"""Synthetic test data. Dirty values and malformed CSV lines are intentional."""

import random
from datetime import UTC, date, datetime, time, timedelta
from math import inf, nan
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from scrollgauge.schema import (
    ARRIVAL_SCHEMA,
    CATEGORY_COLUMNS,
    FLAG_COLUMNS,
    USAGE_SCHEMA,
)

HEADER = ",".join(USAGE_SCHEMA.names)
FIRST_DAY = date(2025, 4, 1)
SHARED_ACCOUNT = 7

BLANK_LINES = ("", "   ", "\t", " \t ", "\x1a")

# Exceeds the column limit of Spark's CSV parser, simulating an export with missing line breaks.
TOO_MANY_FIELDS_LINE = "," * 21_000

RECORDS_ARROW_SCHEMA = to_arrow_schema(USAGE_SCHEMA).append(
    pa.field("ingestion_ts", pa.timestamp("us", "UTC"))
)
ARRIVALS_ARROW_SCHEMA = to_arrow_schema(ARRIVAL_SCHEMA)
LINES_ARROW_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int64(), "line_text": pa.string()}
)
REGIONS_ARROW_SCHEMA = pa.schema({"country": pa.string(), "region_name": pa.string()})

# Composed and decomposed accents differ, and the last two sort differently in UTF-16 and UTF-8.
_COUNTRY_VALUES = [
    "Arn",
    "arn",
    "Arn ",
    "Bel, Isle of",
    "Cé",
    "Cé",
    "",
    None,
    "Ａ",
    "\U0001f30d",
]
_BLANK_VALUES = ["", " ", None]
_GENDER_VARIANTS = [
    "Male",
    " mALE ",
    "female",
    "non-binary",
    "\tmale",
    "Male\xa0",
    "école  b",
    *_BLANK_VALUES,
]
_BOOLEAN_VARIANTS = [
    "Yes",
    " y ",
    "TRUE",
    "1",
    "no",
    "N",
    "0",
    "former",
    "1.0",
    "\ty",
    "",
    None,
]


def date_for_day(day_offset: int) -> date:
    return FIRST_DAY + timedelta(days=day_offset)


def morning_after(day_offset: int) -> datetime:
    return datetime.combine(date_for_day(day_offset + 1), time(6), UTC)


def make_record(**values) -> dict:
    """Build a usage record with valid defaults, overridden by ``values``."""
    return {
        "user_id": 1,
        "country": "Arn",
        "age": 30,
        **dict.fromkeys(CATEGORY_COLUMNS, "Female"),
        **dict.fromkeys(FLAG_COLUMNS, "no"),
        "body_mass_index": 22.0,
        "sleep_hours_per_night": 7.0,
        "exercise_hours_per_week": 3.0,
        "daily_active_minutes_instagram": 100.0,
        "sessions_per_day": 10,
        "time_on_reels_per_day": 40.0,
        "time_on_feed_per_day": 30.0,
        "average_session_length_minutes": 10.0,
        "user_engagement_score": 4.0,
        "activity_date": FIRST_DAY,
        "profile_note": None,
        "ingestion_ts": morning_after(0),
        **values,
    }


def make_arrival(arrival_id: int, on: int = 0, **values) -> dict:
    """Build an arrival for day offset ``on``, received the next morning, with optional overrides."""
    defaults = {
        "arrival_id": arrival_id,
        "received_ts": morning_after(on),
        "activity_date": date_for_day(on),
    }
    return make_record(**{**defaults, **values})


def frame(spark, rows, schema: pa.Schema = RECORDS_ARROW_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def write_parquet(path: Path, rows, schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def csv_line(values: dict, columns=USAGE_SCHEMA.names) -> str:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        if isinstance(value, float):
            text = (
                text.removesuffix(".0").replace("nan", "NaN").replace("inf", "Infinity")
            )
        escaped = text.replace('"', '\\"')
        return f'"{escaped}"' if "," in text or '"' in text else text

    return ",".join(
        format_field(values.get(column.strip().lower(), "other")) for column in columns
    )


def write_csv(path: Path, lines) -> str:
    """Write the lines to ``path`` and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def make_line_records(lines_by_file: dict) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_data_folder(
    folder: Path, records=(), arrivals=(), lines=(), legacy=(), regions=()
) -> str:
    write_parquet(folder / "usage_records.parquet", records, RECORDS_ARROW_SCHEMA)
    write_parquet(folder / "usage_arrivals.parquet", arrivals, ARRIVALS_ARROW_SCHEMA)
    write_parquet(folder / "usage_csv_lines.parquet", lines, LINES_ARROW_SCHEMA)
    write_parquet(folder / "legacy_csv_lines.parquet", legacy, LINES_ARROW_SCHEMA)
    write_parquet(folder / "country_regions.parquet", regions, REGIONS_ARROW_SCHEMA)
    return str(folder)


def generate_edge_case_records(
    count: int, seed: int, days=(*range(10), *range(22, 30))
) -> list[dict]:
    """Generate records with nulls, NaN, infinities, ties, duplicates and key skew.

    About a third belong to one account. Measures are multiples of 1/4, so their sums are
    exact in any order and ties are unaffected by floating-point error.
    """
    rng = random.Random(seed)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice([*edge_cases, None]) if rng.random() < 0.04 else default

    def generate_record() -> dict:
        user_id = (
            SHARED_ACCOUNT
            if rng.random() < 1 / 3
            else rng.randrange(-20, 200) + seed * 20
        )
        reels_minutes = float(user_id * 37 % 110 + rng.randrange(20))
        return make_record(
            user_id=maybe_edge_case(user_id, 2**63 - 1, -(2**63)),
            country=maybe_edge_case(
                _COUNTRY_VALUES[user_id % 25] if user_id % 25 < 10 else "Arn",
                *_COUNTRY_VALUES,
            ),
            age=maybe_edge_case(
                13 + user_id % 5 if user_id % 2 else 13 + user_id % 78,
                -1,
                12,
                13,
                90,
                91,
            ),
            gender=maybe_edge_case(_GENDER_VARIANTS[user_id % 4], *_GENDER_VARIANTS),
            **{column: rng.choice(_GENDER_VARIANTS) for column in CATEGORY_COLUMNS[1:]},
            **{column: rng.choice(_BOOLEAN_VARIANTS) for column in FLAG_COLUMNS},
            body_mass_index=maybe_edge_case(
                18 + user_id % 40 / 4, 9.75, 10.0, 60.0, 60.25, nan
            ),
            sleep_hours_per_night=maybe_edge_case(
                rng.randrange(40) / 4, -0.5, 16.0, 16.5, nan
            ),
            exercise_hours_per_week=(
                None if reels_minutes > 50 else maybe_edge_case(2.0, 40.0, 40.5, -inf)
            ),
            daily_active_minutes_instagram=maybe_edge_case(
                reels_minutes + 40, -5.0, 0.0, 1440.0, 1440.25, nan
            ),
            sessions_per_day=maybe_edge_case(rng.randrange(1, 20), -1, 240),
            time_on_reels_per_day=maybe_edge_case(
                reels_minutes, -1.0, 60.0, 60.25, nan, inf
            ),
            time_on_feed_per_day=maybe_edge_case(float(rng.randrange(40)), -1.0, nan),
            average_session_length_minutes=maybe_edge_case(
                rng.randrange(80) / 4, -1.0, -inf
            ),
            user_engagement_score=maybe_edge_case(
                reels_minutes // 6 / 2 if user_id % 3 else 0.0, nan, inf, -inf, -0.0
            ),
            activity_date=maybe_edge_case(
                date_for_day(rng.choice(days)), date(1969, 12, 31)
            ),
            profile_note=maybe_edge_case(
                None, 'says "hi", twice', "🙂 привет", "long, " * 3000
            ),
        )

    records = [generate_record() for _ in range(count)]
    return [
        *records,
        *records[:20],
        make_record(user_id=901, daily_active_minutes_instagram=-1e-6),
        make_record(user_id=902, user_engagement_score=None),
        make_record(user_id=None, country="Nobody's"),
        make_record(**dict.fromkeys(USAGE_SCHEMA.names)),
    ]


def generate_edge_case_arrivals(count: int, seed: int) -> list[dict]:
    """Generate late, out-of-order edge-case arrivals with tied timestamps around midnight."""
    rng = random.Random(seed)
    arrivals = []
    for arrival_id, record in enumerate(
        generate_edge_case_records(count, seed, days=range(8))
    ):
        midnight = datetime.combine(record["activity_date"] or FIRST_DAY, time(), UTC)
        delay = timedelta(
            days=rng.choice([1, 2, 2, 5]), microseconds=rng.choice([-1, 0])
        )
        arrivals.append(
            {**record, "arrival_id": arrival_id, "received_ts": midnight + delay}
        )
    rng.shuffle(arrivals)
    return arrivals


def generate_correlated_records(user_ids: range, seed: int) -> list[dict]:
    """Generate one record per user, scored from stable per-user features, mainly reels time."""
    noise_rng = random.Random(seed)

    def generate_record(user_id: int) -> dict:
        user_rng = random.Random(user_id)
        usage_scale = user_rng.lognormvariate(0, 0.6)
        reels_minutes = (
            round(
                160
                * usage_scale
                * user_rng.lognormvariate(0, 0.3)
                * noise_rng.uniform(0.9, 1.1)
            )
            / 4
        )
        feed_minutes = (
            round(120 * usage_scale**0.5 * user_rng.lognormvariate(0, 0.4)) / 4
        )
        daily_minutes = reels_minutes + feed_minutes + user_rng.randrange(60)
        sessions = user_rng.randrange(2, 20)
        score = (3 * reels_minutes + feed_minutes + 4 * sessions) * noise_rng.uniform(
            0.9, 1.1
        )
        return make_record(
            user_id=user_id,
            country=user_rng.choice(_COUNTRY_VALUES),
            age=user_rng.randrange(13, 70),
            gender=user_rng.choice(_GENDER_VARIANTS),
            daily_active_minutes_instagram=daily_minutes,
            sessions_per_day=sessions,
            time_on_reels_per_day=reels_minutes,
            time_on_feed_per_day=feed_minutes,
            average_session_length_minutes=round(4 * daily_minutes / sessions) / 4,
            user_engagement_score=round(score) / 64,
        )

    return [generate_record(user_id) for user_id in user_ids]


def generate_training_tables() -> dict:
    """Generate two periods of overlapping users with learnable tiers, plus edge-case records."""
    later_records = [
        *generate_correlated_records(range(1500, 4500), seed=1),
        *generate_edge_case_records(150, seed=1),
    ]
    return {
        "records": [
            *generate_correlated_records(range(1000, 4000), seed=0),
            *generate_edge_case_records(150, seed=0),
        ],
        "arrivals": [
            make_arrival(arrival_id, **record)
            for arrival_id, record in enumerate(later_records)
        ],
    }


class CsvExport(NamedTuple):
    csv_dir: str
    data_dir: str


def write_csv_export(folder: Path, seed: int) -> CsvExport:
    """Write edge-case records as CSV, and as Parquet for the reference SQL.

    Empty strings are converted to null because empty CSV fields are read as null.
    """
    records = [
        {name: None if value == "" else value for name, value in record.items()}
        for record in generate_edge_case_records(300, seed)
    ]
    csv_dir = write_csv(folder / "csv" / "usage.csv", [HEADER, *map(csv_line, records)])
    return CsvExport(csv_dir, write_data_folder(folder / "data", records))


def make_malformed_lines() -> list[str]:
    valid_line = csv_line(make_record())
    invalid_values = {
        "user_id": ["9223372036854775808", "1.0"],
        "age": ["3.5", "2147483648", "many"],
        "body_mass_index": ["n/a", "23,5", "5d", "0x1p3", " "],
        "activity_date": ["2025-02-30", "2025-4-1", "2025", "2025-04-01 06:00"],
    }
    return [
        *(
            csv_line(make_record(**{column: text}))
            for column in invalid_values
            for text in invalid_values[column]
        ),
        csv_line(make_record(age="x", sessions_per_day="y")),
        *BLANK_LINES,
        valid_line + TOO_MANY_FIELDS_LINE,
        f'{valid_line},"surplus, quoted"{TOO_MANY_FIELDS_LINE}',
        "5",
        ",",
        valid_line.removesuffix(","),
        valid_line + ",",
        valid_line + ',"surplus, quoted",more',
        HEADER,
    ]


def generate_edge_case_tables() -> dict:
    data_lines = [
        csv_line(record) for record in generate_edge_case_records(300, seed=2)
    ]
    lines = {
        10: [HEADER, *data_lines[:250]],
        9: [HEADER],
        -3: [HEADER, *data_lines[250:], *make_malformed_lines()],
    }
    layouts = [
        USAGE_SCHEMA.names[::-1],
        [" User_Id", "DEVICE_KIND", "AGE ", "profile_note", "activity_date"],
        ["device_kind"],
    ]
    legacy = {
        file_id: [
            ",".join(names),
            *(
                csv_line(record, names)
                for record in generate_edge_case_records(30, file_id)
            ),
            "",
        ]
        for file_id, names in enumerate(layouts)
    }
    legacy[3] = [
        'age,"Country",AGE',
        '1,"x, y",2,surplus',
        "3.5",
        *BLANK_LINES,
        f"4{TOO_MANY_FIELDS_LINE}",
    ]
    legacy[4] = [HEADER]
    regions = {
        "Arn": "North",
        "Bel, Isle of": "North",
        "Cé": "South",
        "Nowhere": "Empty",
    }
    return {
        "records": generate_edge_case_records(900, seed=0),
        "arrivals": generate_edge_case_arrivals(900, seed=1),
        "lines": make_line_records(lines)[::-1],
        "legacy": make_line_records(legacy)[::-1],
        "regions": [
            {"country": country, "region_name": region}
            for country, region in regions.items()
        ],
    }
