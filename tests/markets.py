"""Builders for small market test tables. All tickers, prices and malformed lines are synthetic."""

import datetime as dt
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.models.networks import NETWORK_KINDS, get_layer_shapes
from barloom.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, BAR_SCHEMA
from barloom.session import create_local_df
from barloom.sources.market import TABLES

HEADER = ",".join(BAR_COLUMNS)
LAST_STORED_DAY = 799
EDGE_CASE_TICKERS = [
    "",
    " PAD",
    "007",
    "Q\"U,O'TE\\",
    "two\nlines",
    "Ünï",
    "null",
    "#1",
]


def make_date(number: int) -> dt.date:
    """Return the date ``number`` days after Monday, 2023-01-02."""
    return dt.date(2023, 1, 2) + dt.timedelta(days=number)


def make_timestamp(number: int, seconds: float = 0) -> dt.datetime:
    return dt.datetime.combine(make_date(number), dt.time(22)) + dt.timedelta(
        seconds=seconds
    )


def file_name(number: int, extension: str = "parquet") -> str:
    return f"bars_{make_date(number)}.{extension}"


def bar(ticker, number, close=10.0, **overrides) -> tuple:
    """Build a consistent OHLCV bar around ``close``, then apply any column overrides."""
    base_price = close if close is not None and np.isfinite(close) else 10.0
    row = [
        ticker,
        make_date(number),
        base_price - 0.25,
        base_price + 1,
        base_price - 1,
        close,
        1000.0 + number % 7,
        close,
    ]
    return tuple(
        (dict(zip(BAR_COLUMNS, [*row, make_timestamp(number)])) | overrides).values()
    )


def generate_bars(ticker, days, seed) -> list[tuple]:
    """Generate random-walk bars with no missing values for the given days."""
    rng = np.random.default_rng(seed)
    closes = np.round(
        50 * np.exp(np.cumsum(rng.normal(0, 0.02, len(days)))), 2
    ).tolist()
    return [
        bar(
            ticker,
            day,
            close,
            open=round(close + rng.uniform(-0.5, 0.5), 2),
            high=round(close + rng.uniform(0.5, 2), 2),
            volume=float(rng.integers(1000, 9000)),
        )
        for day, close in zip(days, closes)
    ]


def make_series_df(spark, **columns):
    """Build a DataFrame of one ticker's bars on consecutive days, using the given column values."""
    rows = [
        bar(
            "A",
            day,
            **{
                name: None if v is None else float(v)
                for name, v in zip(columns, values)
            },
        )
        for day, values in enumerate(zip(*columns.values()))
    ]
    return create_local_df(spark, rows, BAR_SCHEMA)


def column(df, name) -> list:
    return [row[name] for row in df.orderBy("ticker", "date").collect()]


def write_rows(path, rows, schema=BAR_SCHEMA) -> str:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write(data_dir, tables) -> str:
    """Write every market table to ``data_dir`` as Parquet; tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        write_rows(Path(data_dir) / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def _apply_changes(rows, places, **overrides):
    for i in places:
        rows[i] = tuple((dict(zip(BAR_COLUMNS, rows[i])) | overrides).values())
    return rows


def _build_stored_bars() -> list[tuple]:
    end = LAST_STORED_DAY + 1
    gap_bars = generate_bars("GAPS", range(end), 1)
    _apply_changes(
        gap_bars,
        [0, 40, *range(100, 170), *range(end - 45, end - 28), end - 1],
        close=None,
    )
    _apply_changes(gap_bars, [0, 300, 503], closeadj=nan)
    _apply_changes(gap_bars, [200, 201], close=0.0, closeadj=0.0, open=0.0, low=0.0)
    _apply_changes(gap_bars, [260], close=-3.0, closeadj=-3.0)
    _apply_changes(gap_bars, [280], closeadj=25.0)
    _apply_changes(gap_bars, [330], high=1.0, volume=inf)
    _apply_changes(gap_bars, [400, 401, 402], volume=0.0)
    _apply_changes(gap_bars, range(440, 475), **dict.fromkeys(BAR_VALUE_COLUMNS, 0.1))
    rows = [
        *gap_bars,
        *generate_bars("DAILY", range(end), 2),
        *generate_bars("daily", range(end - 30, end), 3),
        *generate_bars("WEEKDAY", [n for n in range(end) if n % 7 < 5], 4),
        *generate_bars("EXACT", range(end - 252, end), 5),
        *generate_bars("ALMOST", range(end - 249, end), 6),
        *generate_bars("OLD", range(-9400, -8900), 7),
        *_apply_changes(
            generate_bars("SILENT", range(end - 500, end), 8), range(500), volume=None
        ),
        *_apply_changes(
            generate_bars("STEADY", range(end - 250, end), 9), range(250), volume=0.1
        ),
        bar("ONCE", 5),
        bar("NEVER", 5, close=None),
        bar(None, 7),
        bar("DAILY", 7, date=None),
        *(
            row
            for seed, ticker in enumerate(EDGE_CASE_TICKERS)
            for row in generate_bars(ticker, range(end - 360, end), seed)
        ),
    ]
    corrections = [
        bar("DAILY", 50, close=None, lastupdated=make_timestamp(60)),
        bar("DAILY", 90, lastupdated=make_timestamp(1)),
    ]
    hot_key_versions = [
        bar(
            "WEEKDAY", 700, 40 + n / 1000, lastupdated=make_timestamp(700, n // 2 - 900)
        )
        for n in range(0, 3000, 2)
    ]
    return [*rows, *rows[::50], *corrections, *hot_key_versions, *hot_key_versions]


def _build_incoming_bars() -> list[tuple]:
    days = range(LAST_STORED_DAY - 1, LAST_STORED_DAY + 9)
    tickers = ["GAPS", "DAILY", "EXACT", "ALMOST", "NEVER", "LISTED", ""]
    rows = [
        (file_name(n), *row)
        for seed, t in enumerate(tickers)
        for n, row in zip(days, generate_bars(t, days, seed))
    ]
    rows += [(file_name(n), *bar("STEADY", n, 40.0 + n % 3, volume=0.1)) for n in days]
    next_day = LAST_STORED_DAY + 1
    return [
        *rows,
        *rows[::9],
        *(
            (file_name(next_day + 300), *row)
            for row in generate_bars("FRESH", range(next_day, next_day + 260), 10)
        ),
        (file_name(next_day - 1), *bar("EARLY", next_day + 2)),
        (file_name(next_day + 3), *bar("DAILY", next_day + 1, 5.0)),
        (
            file_name(next_day + 4),
            *bar("DAILY", next_day + 2, nan, lastupdated=make_timestamp(next_day + 4)),
        ),
        (
            file_name(next_day + 4),
            *bar("DAILY", 20, 11.0, lastupdated=make_timestamp(next_day)),
        ),
        (file_name(next_day + 4), *bar("DAILY", 21, 12.0)),
        (file_name(next_day + 5), *bar("ONCE", 4)),
        *[(file_name(next_day + 5), *bar(None, next_day + 5, nan))] * 2,
        (file_name(next_day + 6), *bar(None, next_day + 5, nan)),
        (file_name(next_day + 6), *bar("DAILY", next_day, date=None)),
        ("bars_2025-02-30.parquet", *bar("DAILY", next_day + 20)),
        ("bars_latest.parquet", *bar("DAILY", 3)),
        (file_name(next_day) + ".tmp", *bar("DAILY", next_day + 21)),
    ]


def _build_daily_csv_files() -> dict[str, tuple[str | None, list[str]]]:
    day = LAST_STORED_DAY + 10
    date = make_date(day)
    timestamp = make_timestamp(day)
    edge_case_numbers = [
        "N/A",
        "NaN",
        "",
        " 7 ",
        "1e3",
        "-.5",
        "5.",
        "+1E-2",
        "1..5",
        "inf",
        "0x10",
        "1d",
        '"1,200"',
    ]
    edge_case_dates = [
        "",
        "2025-02-30",
        "2025-3-1",
        "03/01/2025",
        f" {date}",
        f"{date} 00:00:00",
    ]
    edge_case_timestamps = [
        "",
        f"{timestamp}.25",
        f"{date}T22:00:00",
        f"{date} 25:00:00",
        str(date),
        "pending",
    ]
    lines = [
        *(
            f"N{i},{date},1,2,{text},1,100,1,{timestamp}"
            for i, text in enumerate(edge_case_numbers)
        ),
        *(
            f"D{i},{text},1,2,1,1,100,1,{timestamp}"
            for i, text in enumerate(edge_case_dates)
        ),
        *(
            f"S{i},{date},1,2,1,1,100,1,{text}"
            for i, text in enumerate(edge_case_timestamps)
        ),
        *(
            f"{text},{date},50,52,49,51,100,51,{timestamp}"
            for text in ["DAILY", " PAD", "", '"A,""B"""', "N/A"]
        ),
        f"WEEKDAY,{date},50,52,49,51,100,51,",
        *["", " ", HEADER, f"CUT,{date},1", f"LONG,{date},1,2,1,1,100,1,{timestamp},0"],
    ]
    reordered_header = (
        '"date",ticker,venue,close,closeadj,open,high,low,volume,lastupdated'
    )
    return {
        file_name(day, "csv"): (HEADER, lines + lines[:2]),
        file_name(day + 1, "csv"): (
            reordered_header,
            [f"{date},DAILY,X,48,48,50,52,47,100,{timestamp}"],
        ),
        file_name(day + 2, "csv"): ("code,message", ["E1,try later", ""]),
        file_name(day + 3, "csv"): (None, []),
        file_name(day + 4, "csv"): (HEADER, []),
        "bars_2025-06-31.csv": (HEADER, lines[:3]),
    }


_UPLOADS = {
    "Kinds.CSV": (
        'flag,whole,huge,"real, quoted",day,almost_day,padded,blank,,flag',
        [
            "TRUE,+1,9223372036854775807,1,2024-02-29,2024-02-29,1,,x,1",
            f'false,-007,9223372036854775808,2.5e3,,2023-02-29, 2,"","{'long, ""text"" ' * 3000}",',
            "",
        ],
    ),
    "ragged.csv": ("a,b", ["1,2", "1,2,3"]),
    "short.csv": ("a,b", ["1"]),
    "header only.csv": ("a,b", []),
    "headless.csv": (None, []),
    "blank.csv": ("", ["1"]),
    "...csv": ("a", ["1", "1"]),
    "notes.txt": ("a", ["1"]),
}


def generate_sample_rows(count: int, seed: int = 0, steps: int = 252) -> list[tuple]:
    """Generate training samples whose label depends on the last time step; one in five contains a null."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        x = rng.normal([0, 0, 3], [0.02, 1, 1], (steps, 3))
        y = float(0.5 * x[-1, 0] + 0.01 * x[-1, 1] + rng.normal(0, 0.003))
        x[0] = [nan, 7.0, x[0, 2] if i > count * 0.6 else inf]
        features = x.tolist() if i % 2 else np.nan_to_num(x, posinf=1).tolist()
        if i % 5 == 0:
            features[1 + i % (steps - 1)][i % 3] = None
        date = dt.date(2015 + i * 6 // count, 1 + i % 12, 1)
        rows.append((EDGE_CASE_TICKERS[i % 8], i // 8, date, date, date, features, y))
    return rows


def weight_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    return [
        (
            kind,
            layer,
            unit,
            rng.normal(0, 0.1),
            rng.normal(0, fan_in**-0.5, fan_in).tolist(),
        )
        for kind in NETWORK_KINDS
        for layer, (num_units, fan_in) in enumerate(get_layer_shapes(kind), start=1)
        for unit in range(num_units)
    ]


def _build_samples() -> list[tuple]:
    rows = generate_sample_rows(43)
    *_, date, x, y = rows[2]
    invalid_samples = [
        (x, nan),
        (x, inf),
        (x[1:], y),
        ([], y),
        ([None, *x[1:]], y),
        ([x[0][:2], x[1] + [0], *x[2:]], y),
    ]
    return rows + [
        ("BAD", n, date, date, date, *sample)
        for n, sample in enumerate(invalid_samples)
    ]


def build_dirty_tables() -> dict[str, list[tuple]]:
    """Build tables with every data quality issue jobs must handle; one hot key makes up a third of the bars."""
    incoming_bars = _build_incoming_bars()
    csv_files = _build_daily_csv_files()
    file_names = sorted(
        {row[0] for row in incoming_bars} | {file_name(LAST_STORED_DAY + 9)}
    )
    common_stocks = [
        "GAPS",
        "DAILY",
        "WEEKDAY",
        "EXACT",
        "OLD",
        "SILENT",
        "NO_BARS",
        "UNMEASURED",
        *EDGE_CASE_TICKERS,
    ]
    return {
        "daily_bars": _build_stored_bars(),
        "bar_drops": incoming_bars,
        "landed_files": [
            *(
                (name, "daily", make_timestamp(800 + i // 2 + 9 * (i == 4)), None)
                for i, name in enumerate(file_names)
            ),
            *(
                (name, "daily", make_timestamp(820), header)
                for name, (header, _) in csv_files.items()
            ),
            *(
                (name, "uploads", make_timestamp(820), header)
                for name, (header, _) in _UPLOADS.items()
            ),
        ],
        "drop_lines": [
            *((name, line) for name, (_, lines) in csv_files.items() for line in lines),
            ("bars_2020-01-01.csv", "from a file that is not listed"),
        ],
        "upload_lines": [
            (name, line) for name, (_, lines) in _UPLOADS.items() for line in lines
        ],
        "ticker_master": [
            *(
                (
                    t,
                    "Made up",
                    "ADR Common STOCK",
                    [None, "N", "No", "0", "FALSE"][n % 5],
                )
                for n, t in enumerate(common_stocks)
            ),
            ("DAILY", None, "Common Stock", "Y"),
            ("STEADY", None, "Common Stock", " N"),
            ("STEADY", None, "Fund", "N"),
            ("ALMOST", None, None, None),
            (None, None, "Common Stock", "N"),
        ],
        "ticker_metrics": [
            *(
                (t, make_date(n), 6e6 if t == "DAILY" else 1e6)
                for t in common_stocks
                if t != "UNMEASURED"
                for n in (9, 790, 790)
            ),
            ("GAPS", make_date(500), nan),
            ("GAPS", make_date(600), 2e6),
            ("SILENT", make_date(791), inf),
            ("WEEKDAY", make_date(790), None),
            ("007", make_date(791), 999_999.0),
            ("DAILY", None, 1.0),
            (None, make_date(792), 5e6),
        ],
        "metrics_feed": [
            *[("007", make_date(800), 3e6)] * 2,
            ("007", make_date(800), nan),
            ("007", make_date(795), 1.0),
            ("Ünï", make_date(801), None),
            ("UNMEASURED", make_date(792), 5e6),
            ("LISTED", make_date(802), 5e6),
            (None, make_date(803), 1.0),
            ("DAILY", None, 1.0),
        ],
        "watchlist": [
            (t,)
            for t in [
                "GAPS",
                "DAILY",
                "DAILY",
                "EXACT",
                "FRESH",
                "UNKNOWN",
                None,
                *EDGE_CASE_TICKERS,
            ]
        ],
        "training_samples": _build_samples(),
        "net_weights": weight_rows(),
    }
