"""Test data generators for the raw tables. All data, including malformed text, is synthetic."""

import random
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.settings import MIN_HOT_KEY_ROWS
from tallyhouse.sources.raw import SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

# Settings that exercise the hot-key and large-table code paths with only a few hundred rows.
LARGE_DATA_SETTINGS = {
    MIN_HOT_KEY_ROWS.name: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Strings that differ only in case, whitespace or Unicode normalization form, plus two that sort
# differently by code point than in UTF-16.
_CONFUSABLE_STRINGS = [
    "",
    "a",
    "A",
    "a ",
    "\ta",
    "\u00e9",
    "e\u0301",
    "\u00c9",
    "\uff5e",
    "\U0001f514",
]

_EDGE_CASE_BAR_TIMES = [
    *(
        "",
        "NaT",
        "2023-05-32 00:00:00",
        "2023-02-29",
        "2023-6-1 00:00:00",
        " 2023-06-01",
        "2023",
    ),
    *(
        "2023-06-1 00:00:00",
        "+023-06-01",
        "\uff12023-06-01",
        "2023-06-01",
        "2023-06-01T00:00:00",
    ),
    *(
        "2023-06-01 24:00:00",
        "2023-06-01 00:60:00",
        "2023-03-12 02:30:00-05:00",
        "2024-02-29x",
    ),
]

_VALID_CSV_LINES = [
    "Ana,F",
    "Ana,F",
    "O'Neil,M",
    ",",
    " Jo ,f ",
    "민준,M",
    '"Al",M',
    '"",F',
]
_EDGE_CASE_CSV_LINES = [
    *("", " \t", "alone", "a,b,c", "a\rb,F"),
    *('"Lee, Jr",M', 'Jo"e,M', '"Jo""e",M', '"open,F'),
]


def write_raw_file(base_dir: Path | str, table: str, rows: Sequence[tuple]) -> Path:
    """Write `rows` to a new Parquet file of a raw table under `base_dir` and return its path."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
    path = Path(base_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
    return path


def write_raw_tables(base_dir: Path, tables: Tables, files: int = 1) -> str:
    """Write each table's rows round-robin to `files` files and return the source directory."""
    for table, rows in tables.items():
        for index in range(files):
            write_raw_file(base_dir, table, rows[index::files])
    return str(base_dir)


def make_stored_bar(day: date, close: float, loaded_at: datetime | None) -> tuple:
    """Build a `stock_info` row with fixed values except for the date, close and load time."""
    return ("ACME", day, 1.0, 100.0, 1.0, float(close), 500, loaded_at)


def make_fetched_bar(day: date | str, close: float, fetched_at: datetime) -> tuple:
    """Build the `price_history` equivalent of `make_stored_bar`, for a market at UTC+09:00."""
    return (
        "ACME",
        f"{day} 00:00:00+09:00",
        1.0,
        100.0,
        1.0,
        float(close),
        500,
        0,
        0,
        fetched_at,
    )


def generate_edge_case_tables(seed: int = 0) -> Tables:
    """Generate small tables with nulls, ties, duplicates, boundary values and a hot key each."""
    rng = random.Random(seed)
    tables = {
        **_generate_session_tables(rng),
        **_generate_price_tables(rng),
        "nps_responses": _generate_nps_responses(rng),
    }
    with_duplicates = {
        name: [*rows, *rng.sample(rows, 8)] for name, rows in tables.items()
    }
    return {**with_duplicates, "name_gender_files": _generate_downloads(rng)}


def _choose_skewed_value(rng: random.Random, hot_value, other_values: Sequence):
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _generate_session_tables(rng: random.Random) -> Tables:
    session_ids = [
        None,
        None,
        *_CONFUSABLE_STRINGS,
        *(f"s{number}" for number in range(70)),
    ]
    session_ids += 2 * ["many users", "many times", "many payments"]
    user_ids = [None, None, -1, 0, 2**62, *range(10, 40)]
    channels = [
        None,
        "start",
        "none",
        *_CONFUSABLE_STRINGS,
        *(4 * ["organic", "email"]),
    ]

    noon = datetime(2023, 4, 10, 12)
    epsilon = timedelta(microseconds=1)
    boundaries = [
        datetime(2023, month, day) for month, day in [(1, 1), (4, 1), (5, 15), (6, 1)]
    ]
    boundaries += [noon, noon + timedelta(days=7), noon + timedelta(days=30)]
    dst_gap = datetime(2023, 3, 12, 2, 30)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    timestamps = [
        None,
        None,
        dst_gap,
        dst_overlap,
        *boundaries,
        *(t - epsilon for t in boundaries),
    ]
    timestamps += [noon + timedelta(hours=rng.randint(-2000, 2000)) for _ in range(15)]
    amounts = [None, None, 0, -30, 7, 30, 30, 100, 2**40]

    choice = rng.choice
    return {
        "user_session_channel": [
            (
                _choose_skewed_value(rng, 1, user_ids),
                _choose_skewed_value(rng, "many users", session_ids),
                choice(channels),
            )
            for _ in range(240)
        ],
        "session_timestamp": [
            (_choose_skewed_value(rng, "many times", session_ids), choice(timestamps))
            for _ in range(180)
        ],
        "session_transaction": [
            (
                _choose_skewed_value(rng, "many payments", session_ids),
                choice([None, True, False, False]),
                choice(amounts),
            )
            for _ in range(50)
        ],
    }


def _generate_price_tables(rng: random.Random) -> Tables:
    symbols = ["a", "A", "a ", ""]
    days = [
        date(2023, 6, 1) - timedelta(days=lag)
        for lag in (0, 1, 3, 4, 5, 6, 20, 40, 95, 152)
    ]
    load_times = [
        datetime(2023, 6, 5, 10),
        datetime(2023, 6, 6),
        datetime(2023, 6, 6, 0, 0, 0, 1),
    ]
    load_times += [datetime(2023, 5, 1), *(datetime(2023, 6, day) for day in (2, 3, 8))]
    midnight_times = [
        f"{day} 00:00:00{offset}" for day in days for offset in ("+09:00", "")
    ]
    bar_times = _EDGE_CASE_BAR_TIMES + midnight_times

    def generate_ohlcv() -> tuple:
        bar = [10.0, 12.0, 9.0, rng.choice([10.0, 11.0]), rng.choice([5, 5, 5, 2**40])]
        if rng.random() < 0.4:
            bar[rng.randrange(4)] = rng.choice(
                [None, nan, inf, -inf, 0.0, -1.0, 1000.0]
            )
        if rng.random() < 0.15:
            bar[4] = rng.choice([None, -1, 0])
        return tuple(bar)

    def generate_price_history_row() -> tuple:
        key = _choose_skewed_value(
            rng, ("A", "2023-06-01"), [(s, t) for s in symbols for t in bar_times]
        )
        dividend, split = rng.choices(
            [None, nan, -1.0, 2.0, 0.0], [1, 1, 1, 1, 12], k=2
        )
        return (*key, *generate_ohlcv(), dividend, split, rng.choice(load_times))

    def generate_stock_info_row() -> tuple:
        keys = [
            (symbol, day)
            for symbol in [*symbols[1:], "delisted"]
            for day in [None, *days]
        ]
        return (
            *_choose_skewed_value(rng, ("A", days[1]), keys),
            *generate_ohlcv(),
            rng.choice([None, *load_times]),
        )

    return {
        "price_history": [generate_price_history_row() for _ in range(300)],
        "stock_info": [generate_stock_info_row() for _ in range(120)],
    }


def _generate_downloads(rng: random.Random) -> list[tuple]:
    def generate_csv_body() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(
                [None, "", "\n", "\ufeff", "name,gender", "name,gender\nAna,F"]
            )
        lines = rng.choices(_VALID_CSV_LINES, k=rng.randint(0, 6))
        if rng.random() < 0.4:
            lines.insert(rng.randint(0, len(lines)), rng.choice(_EDGE_CASE_CSV_LINES))
        text = rng.choice(["\n", "\n", "\r\n", "\r"]).join(["name,gender", *lines])
        padding = ["", "", "\n", "\ufeff", "\u3000\n", "\u0085", "\x1c", " \r\n"]
        return rng.choice(padding) + text + rng.choice(padding)

    paths = [*_CONFUSABLE_STRINGS, *(f"lists/{number}.csv" for number in range(15))]
    return [
        (
            file_id,
            _choose_skewed_value(rng, "hot", paths),
            datetime(2023, 6, rng.randint(1, 4)),
            generate_csv_body(),
        )
        for file_id in rng.sample(range(-5, 500), 120)
    ]


def _generate_nps_responses(rng: random.Random) -> list[tuple]:
    ids = [None, None, 2**40, *range(80)]
    timestamps = [
        None,
        datetime(2023, 1, 31, 23, 59, 59),
        *(datetime(2023, m, 1) for m in (1, 2, 3, 4)),
    ]
    scores = [None, 99, *range(-1, 12)]
    choice = rng.choice
    return [
        (_choose_skewed_value(rng, 7, ids), choice(timestamps), choice(scores))
        for _ in range(150)
    ]
