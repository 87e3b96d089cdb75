import html
from datetime import date
from decimal import Decimal

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DataType

from tests.rows import make_df_from_ddl
from worthline.functions import finance, text
from worthline.functions.conditions import clamp, first_truthy
from worthline.functions.html import decode_entities
from worthline.functions.json_values import (
    decode_json,
    decode_records,
    json_type,
    violation_reason,
)

few_examples = settings(max_examples=10, deadline=None, database=None)
edge_case_text = st.text("aZ.-ö商~! \t\n\x1f\x85\xa0\u2003\u200b\u3000😀", max_size=6)


def apply(func, sql_type, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    columns = [f"c{index}" for index in range(len(rows[0]))]
    df = make_df_from_ddl(", ".join(f"{column} {sql_type}" for column in columns), rows)
    return [result for [result] in df.select(func(*map(col, columns))).collect()]


@few_examples
@given(st.lists(edge_case_text, min_size=40))
def test_clean_text_trims_exactly_unicode_whitespace(values):
    trim_pattern = r"^\p{White_Space}+|\p{White_Space}+\Z"
    assert apply(text.clean_text, "string", values) == [
        regex.sub(trim_pattern, "", value) or None for value in values
    ]


@few_examples
@given(st.lists(edge_case_text, min_size=40))
def test_normalize_ticker_is_idempotent(values):
    normalized = apply(text.normalize_ticker, "string", values)
    assert apply(text.normalize_ticker, "string", normalized) == normalized


def test_normalize_ticker_matches_provider_format():
    inputs, expected = zip(
        (" brk.b\t", "BRK-B"),
        ("a.b.c", "A-B-C"),
        ("örvek", "ÖRVEK"),
        ("NA", "NA"),
        ("\xa0", None),
    )
    assert apply(text.normalize_ticker, "string", inputs) == list(expected)


def test_parse_year_requires_exactly_four_ascii_digits():
    values = [" 2021\n", "0070", "FY2021", "2021/22", "202", "２０２１", None]
    assert apply(text.parse_year, "string", values) == [
        2021,
        70,
        None,
        None,
        None,
        None,
        None,
    ]


def test_api_keys_are_redacted_up_to_delimiter():
    # Dummy keys for this test.
    values = ["u?apikey=k1&x=1", "'apikey=k2' apikey=k3\xa0then", "APIKEY=k4", None]
    expected = [
        "u?apikey=***&x=1",
        "'apikey=***' apikey=***\xa0then",
        "APIKEY=k4",
        None,
    ]
    assert apply(text.redact_api_keys, "string", values) == expected


def test_decode_entities_matches_html_unescape():
    values = [
        "A &amp; B",
        "&amp;lt;",
        "&#233;&#x1F600;&#150;",
        "&apos;&lpar;",
        "KV&TZ",
        "&nope; &",
    ]
    assert apply(decode_entities, "string", values) == [
        html.unescape(value) for value in values
    ]


def test_first_truthy_skips_zero_and_null_and_defaults_to_last_value():
    pairs = [(0, 5), (0, None), (None, 0), (-1, 5)]
    assert apply(first_truthy, "bigint", pairs) == [5, None, 0, -1]
    assert apply(first_truthy, "bigint", [(None, 0, 90)]) == [90]
    assert apply(lambda a, b: first_truthy(a, b, blank=""), "string", [("", "x")]) == [
        "x"
    ]


def test_ratio_is_null_when_undefined():
    pairs = [(1, 0), (1, None), (None, 5), (0, 5), (-4, -2)]
    assert apply(finance.ratio, "bigint", pairs) == [None, None, None, 0.0, 2.0]


def test_decimal_ratio_rounds_half_away_from_zero_or_returns_null():
    pairs = [(1, 2_000_000), (-1, 2_000_000), (2**63 - 1, 1), (1, 0)]
    expected = [Decimal("0.000001"), Decimal("-0.000001"), None, None]
    assert apply(finance.decimal_ratio, "bigint", pairs) == expected


def test_relative_change_does_not_overflow_on_extreme_values():
    assert apply(
        finance.relative_change, "bigint", [(2**63 - 1, -(2**63)), (-5, -10)]
    ) == [2.0, 0.5]


def test_clamp_preserves_null():
    assert apply(lambda x: clamp(x, 0.0, 1.0), "double", [-1.0, 0.5, 2.0, None]) == [
        0,
        0.5,
        1,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "bigint",
            [
                ("7", 7, None),
                ('"7"', 7, None),
                ("-2.7", -2, None),
                ("1.5E+3", 1500, None),
                ("0.99999999999999999999", 0, None),
                ("-1." + "9" * 60, -1, None),
                ("9007199254740993e0", 9007199254740993, None),
                ("-9.223372036854775808E18", -(2**63), None),
                ('"+.5e1"', 5, None),
                ("19e-1", 1, None),
                ("5e-9999", 0, None),
                ("9223372036854775807", 2**63 - 1, None),
                ("9223372036854775808", None, "out_of_range"),
                ('"1e30"', None, "out_of_range"),
                ("1e999", None, "out_of_range"),
                ('"N/A"', None, "wrong_type"),
                ('""', None, "wrong_type"),
                ("true", None, "wrong_type"),
                ("[1]", None, "wrong_type"),
                ("null", None, None),
            ],
        ),
        (
            "decimal(18,6)",
            [
                ("0.0000005", Decimal("0.000001"), None),
                ('"-0.0000005"', Decimal("-0.000001"), None),
                ("8.5e-05", Decimal("0.000085"), None),
                ("999999999999.9999995", None, "out_of_range"),
            ],
        ),
        (
            "double",
            [
                ('"1.25"', 1.25, None),
                ('"NaN"', None, "wrong_type"),
                ('"1d"', None, "wrong_type"),
            ],
        ),
        (
            "string",
            [
                ('" a "', " a ", None),
                ("2024", "2024", None),
                ('"😀😀😀😀"', "😀😀😀😀", None),
                ('"abcde"', "abcde", "too_long"),
                ("1.5", None, "wrong_type"),
                ("1e3", None, "wrong_type"),
                ('"\\"1e3"', '"1e3', None),
                ("true", None, "wrong_type"),
                ('{"a": 1}', None, "wrong_type"),
                ("null", None, None),
            ],
        ),
        (
            "date",
            [
                ('"2024-02-29"', date(2024, 2, 29), None),
                ('"2023-02-30"', None, "wrong_type"),
                ('"2024"', None, "wrong_type"),
                ('"2024-02-29 10:00"', None, "wrong_type"),
            ],
        ),
        (
            "boolean",
            [
                ("false", False, None),
                ('"true"', None, "wrong_type"),
                ("1", None, "wrong_type"),
            ],
        ),
    ],
)
def test_json_values_are_cast_strictly(kind, cases):
    data_type = DataType.fromDDL(kind)

    def decode_and_validate(body):
        record = decode_records(body, {"k": data_type})[0]
        return struct(
            record.typed.k, violation_reason(record.raw.k, record.typed.k, data_type, 4)
        )

    results = apply(
        decode_and_validate,
        "string",
        [f'[{{"k": {raw_value}}}]' for raw_value, _, _ in cases],
    )
    assert list(map(tuple, results)) == [case[1:] for case in cases]


def test_decode_json_rejects_trailing_content_and_malformed_input():
    # The malformed bodies are synthetic test data.
    bodies = [
        " [1]\n",
        "null",
        "1.5",
        "[1] x",
        "[1]]",
        '[{"a": 1}',
        '[{"a": 1}]}]',
        "",
        "{'a': 1}",
    ]
    json_types = apply(lambda body: json_type(decode_json(body)), "string", bodies)
    assert json_types == ["array", "null", "number"] + [None] * 6


def test_decode_records_rejects_json_injection_into_wrapper_document():
    # Deliberately malformed synthetic bodies.
    bodies = [
        '[{"revenue":1}],"x":2',
        '[{"revenue":3}]},{"a":1',
        '[{"revenue":2}]}]]] junk',
    ]
    bodies += [
        '[{"revenue":4}]]',
        '[{"revenue":5}],"seal"]',
        '[{"revenue":01e2}]',
        "[{}",
        '[{}],"',
    ]

    def decode_body(body):
        return decode_records(body, {"revenue": DataType.fromDDL("bigint")})

    assert apply(decode_body, "string", bodies) == [None] * len(bodies)
