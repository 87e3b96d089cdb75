"""Fuzzed input tables that sample a few edge-case values per column to force ties and extremes.

All data, including the malformed markup and JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date
from pathlib import Path

from tests.rows import day, write_input_file, make_timestamp, make_page
from worthline.schemas import bronze
from worthline.schemas.table import Table
from worthline.sources.provider import ENDPOINT_NAMES, ENDPOINTS, UNSTORED_FIELDS

TICKERS = [f"T{number}" for number in range(120)] + [
    "A-B",
    "NULL",
    "0070",
    "K&Z +",
    "Ö",
    "😀",
    "Ａ",
]
RAW_TICKERS = TICKERS + ["T1"] * 64 + [" a.b", "t2\u3000", "ö", "", "\xa0"]
DAYS = [day(number) for number in (-100, 0, 1, 1, 2, 9, 90, 91, 200, 273)]

_STRING_VALUES = ["Alpha", "Alpha", " Alpha\n", "alpha", 'B, "b"', "😀", "￮", "", "\t"]
_VALUES_BY_COLUMN = {
    "ticker": RAW_TICKERS,
    "fiscal_year": ["2021", "2023", "2024", "2024", " 2024\t", "2019", "FY2024", ""],
    "period": ["FY"] * 4 + [" fy", "Q1", "Q2", "q3", "Q4", "H1", ""],
    "currency": ["USD"] * 20 + [" usd", "EUR", ""],
    "reported_currency": ["USD"] * 20 + [" usd", "EUR", ""],
    "is_etf": [False, False, False, True],
    "is_actively_trading": [True, True, True, False],
    "statement_date": [
        date(2024, 12, 31),
        date(2023, 12, 31),
        date(1, 1, 1),
        date(9999, 12, 31),
    ],
    "endpoint_name": [*ENDPOINT_NAMES, "Profile", "constituents"],
    "http_status_code": [200, 429, 500, 599, 600],
}
_VALUES_BY_TYPE = {
    "string": _STRING_VALUES,
    "bigint": [101, 103, 5_003, 70_001, 900_007] * 4 + [0, -7, 2**63 - 1, -(2**63) + 1],
    "decimal(18,4)": ["1.7", "13.3", "290.1"] * 3 + ["0", "-1", "99999999999999.9999"],
    "decimal(18,6)": [
        "0",
        "-3",
        "0.1",
        "1",
        "3",
        "20",
        "20.000001",
        "999999999999.999999",
    ],
    "boolean": [False, False, True],
    "date": DAYS,
    "timestamp_ntz": [
        make_timestamp(n, s) for n in (0, 1, 2, 8, 40) for s in (0, 0.25, 1800, 86399.9)
    ],
}
_JSON_VALUES = [
    *(
        "0",
        "3",
        "-2.9",
        "0.4",
        "1.5E+3",
        '"17"',
        '"0.1234565"',
        "9223372036854775807",
        "1e19",
    ),
    *(
        "null",
        "true",
        '"true"',
        '""',
        '"N/A"',
        '"2024"',
        '"FY"',
        '"2024-02-29"',
        '"2023-02-29"',
    ),
    *("[1]", '{"a": 1}', json.dumps("é" * 20), json.dumps("😀" * 256)),
]
_EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    "{ }",
    "0.0",
    "false",
    "true",
    "[{",
    '{"price": 1}',
    "[{}] x",
    "oops",
]


def write_fuzzed_tables(output_dir: Path, seed: int) -> None:
    """Write all eleven input tables to ``output_dir``."""
    rng = random.Random(seed)
    for table in (*bronze.DATA_TABLES, bronze.API_RUN_LOG):
        rows = [_random_row(rng, table) for _ in range(4000)]
        write_input_file(output_dir, table, rows if table.key else rows + rows[:50])
    index_tickers = [*TICKERS[5:], "", " a.b"]
    index_rows = [
        {"ticker": t, "company_name": rng.choice([*_STRING_VALUES, None])}
        for t in index_tickers
    ]
    write_input_file(output_dir, bronze.INDEX_TICKERS, index_rows)
    responses = [
        _random_response(rng) | {"response_id": response_id}
        for response_id in range(1500)
    ]
    write_input_file(output_dir, bronze.API_RESPONSES, responses + responses[:1] * 700)
    write_input_file(
        output_dir, bronze.CONSTITUENT_PAGES, [_random_page(rng) for _ in range(80)]
    )
    csv_texts = (
        "\n".join(["Ticker", *rng.choices(RAW_TICKERS, k=15)]) for _ in range(4)
    )
    write_input_file(
        output_dir,
        bronze.TICKER_FILES,
        [{"file_name": "list.csv", "csv_text": text} for text in csv_texts],
    )
    list_urls = {1: "l/Ö%20", 2: "l?apikey=made-up", 3: "l/Ö%20", 4: "l/new", 5: None}
    write_input_file(
        output_dir,
        bronze.MEMBER_LISTS,
        [{"list_id": n, "url": url} for n, url in list_urls.items()],
    )


def _random_row(rng: random.Random, table: Table) -> dict:
    return {
        field.name: (
            None
            if field.name not in table.required and rng.random() < 0.08
            else rng.choice(
                _VALUES_BY_COLUMN.get(field.name)
                or _VALUES_BY_TYPE[field.dataType.simpleString()]
            )
        )
        for field in table.schema
        if field.name not in table.key
    }


def _random_response(rng: random.Random) -> dict:
    endpoint = rng.choice(ENDPOINTS)
    fields = {
        **endpoint.fields,
        **UNSTORED_FIELDS.get(endpoint, {}),
        "other": ("Price",),
    }

    def random_json_element() -> str:
        keys = (key for keys in fields.values() for key in keys if rng.random() < 0.9)
        record = (
            "{"
            + ", ".join(f'"{key}": {rng.choice(_JSON_VALUES)}' for key in keys)
            + "}"
        )
        return rng.choice([record] * 9 + ["{}", "null", '"text"', "[{}]"])

    records_json = (
        "[" + ", ".join(random_json_element() for _ in range(rng.randint(1, 3))) + "]"
    )
    return {
        "ticker": rng.choice(RAW_TICKERS),
        "endpoint": rng.choice([endpoint.name] * 19 + ["other"]),
        "run_id": rng.choice(["daily", "re run/2"]),
        "url": rng.choice(["u?apikey=made-up&x", "u?apikey=made-up'x apikey=other"]),
        "status": rng.choice([200] * 12 + [201, None]),
        "error": rng.choice([None] * 19 + ["", "at apikey=made-up\xa0later"]),
        "body": rng.choice([records_json] * 60 + _EDGE_CASE_BODIES),
        "run_ts": rng.choice(_VALUES_BY_TYPE["timestamp_ntz"][:3]),
        "fetch_date": rng.choice(DAYS[-2:]),
    }


def _random_page(rng: random.Random) -> dict:
    members = (
        (rng.choice(RAW_TICKERS), rng.choice(_STRING_VALUES))
        for _ in range(rng.randrange(12))
    )
    return make_page(
        *members,
        list_id=rng.choice([1, 1, 2, 3]),
        fetched_at=make_timestamp(rng.randrange(12)),
        status=rng.choice([200] * 8 + [404, None]),
    )
