"""Tests for column expressions, compared with plain Python results."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lossbook.functions import amounts, dates, json_values, text
from lossbook.sources.files import with_parsed_json
from tests.pages import slugify


def evaluate(spark, expression, inputs, sql_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, x {sql_type}")
    return [value for _, value in sorted(df.select("place", expression).collect())]


def test_format_currency_is_exact_beyond_double_precision(spark):
    inputs = [
        Decimal(amount)
        for amount in ("0", "1234.5", "-1234.5", "12345678901234567890123.45")
    ]
    formatted = evaluate(spark, amounts.format_currency("x"), inputs, "decimal(28,2)")
    assert formatted == [
        "$0.00",
        "$1,234.50",
        "$-1,234.50",
        "$12,345,678,901,234,567,890,123.45",
    ]


def test_format_percent_rounds_exact_binary_value(spark):
    rng = random.Random(1)
    ratios = (
        [n / 20_000 for n in range(-500, 3_000)]
        + [rng.uniform(-20, 20) for _ in range(500)]
        + [-0.0, -1e-9]
    )
    formatted = evaluate(
        spark, amounts.format_percent(F.col("x")), [*ratios, None], "double"
    )
    assert formatted == [*(f"{ratio:,.2%}" for ratio in ratios), "n/a"]


def test_parse_date_accepts_only_complete_valid_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "2024-6-3": date(2024, 6, 3),
        "0001-1-1": date(1, 1, 1),
    }
    invalid = [
        "",
        "2024",
        "2024-06",
        "2023-02-29",
        "2024-13-1",
        "0000-01-01",
        "+2024-1-1",
        "2024-1-1 ",
        "2024-1-1\n",
        None,
    ]
    assert evaluate(spark, dates.parse_date("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_default_end_date_in_every_month(spark):
    run_dates = [date(2024, month, day) for month in range(1, 13) for day in (1, 29)]
    end_dates = [
        date(2023, 9, 30),
        *[date(2023, 12, 31)] * 3,
        *[date(2024, 3, 31)] * 3,
        *[date(2024, 6, 30)] * 3,
    ]
    end_dates += [date(2024, 9, 30)] * 2
    assert evaluate(spark, dates.default_thrudate(F.col("x")), run_dates, "date") == [
        end for end in end_dates for _ in "12"
    ]


def test_timestamp_formatting_is_unaffected_by_dst_gap(spark):
    whole_second_ts, fractional_ts = (
        dates.to_clock_column(datetime(2025, 3, 9, 2, 30, 7, micros))
        for micros in (0, 120_000)
    )
    df = spark.range(1).select(
        dates.format_batch_timestamp(fractional_ts),
        dates.format_nanosecond_timestamp(whole_second_ts),
        dates.format_nanosecond_timestamp(fractional_ts),
    )
    assert tuple(df.first()) == (
        "250309-023007",
        "2025-03-09T02:30:07.000000000",
        "2025-03-09T02:30:07.120000000",
    )


def test_group_names_are_cleaned_in_one_pass(spark):
    names = {
        "KEL'S A/B (TV)": "KEL S A B ",
        "A\\B’ (USA)(É1)": "A\\B’ (USA)(É1)",
        "((ab)cd)": "(cd)",
        None: None,
    }
    assert evaluate(spark, text.clean_group_name("x"), names) == list(names.values())


def test_slugify_matches_python_for_unicode_characters(spark):
    characters = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xE000]
    titles = [
        "x".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    titles += ["", "年次", " -A  b- ", "\x1f\xa0é\n", "a . b", "! a !"]
    assert evaluate(spark, text.slugify(F.col("x")), titles) == [
        slugify(title) for title in titles
    ]


@pytest.mark.parametrize(
    ("front", "back", "expected"),
    [
        (3, 1, ["", "a, , a, d", "a, b, c,..., e"]),
        (1, 2, ["", "a,..., a, d", "a,..., d, e"]),
    ],
)
def test_abbreviate_numbers_truncates_middle_of_long_lists(
    spark, front, back, expected
):
    lists = [[None], ["a", "", None, "a", "d"], list("abcde")]
    assert (
        evaluate(
            spark, text.abbreviate_numbers("x", front, back), lists, "array<string>"
        )
        == expected
    )


def test_normalize_group_number_pads_only_ascii_digits(spark):
    group_numbers = [" 42 ", "0000000042", "12345678901", "\t42", "4 2", "٤٢", ""]
    assert (
        evaluate(spark, text.normalize_group_number("x"), group_numbers)
        == ["0000000042"] * 2 + [None] * 5
    )


def test_html_is_escaped_once(spark):
    escaped = evaluate(spark, text.escape_html("x"), ['<a href="x">&amp;\'', None])
    assert escaped == ["&lt;a href=&quot;x&quot;&gt;&amp;amp;&#x27;", ""]


def evaluate_on_payloads(spark, payloads, expression):
    payloads_df = spark.createDataFrame(
        list(enumerate(payloads)), "place int, payload string"
    )
    return [
        value
        for _, value in sorted(
            with_parsed_json(payloads_df).select("place", expression).collect()
        )
    ]


def test_json_parsing_requires_entire_payload_to_be_valid(spark):
    valid = ['{"a": 1}', ' \n{"a": 1}\n', '{"a": 1, "a": 2}', "[]"]
    # Synthetic payloads, intentionally malformed.
    invalid = [
        "",
        " ",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '﻿{"a": 1}',
        '{"a": 1',
    ]
    invalid += [
        '{"a": 1}' + suffix
        for suffix in ("x", "}", "]", ",", ", 0", ", 0]", "{}", "/**/")
    ]
    assert evaluate_on_payloads(spark, valid + invalid, F.isnotnull("document")) == [
        True
    ] * len(valid) + [False] * len(invalid)


JSON_VALUES = [
    '"7"',
    "7",
    "7.0",
    "1.005",
    "1e2",
    "true",
    "null",
    "{}",
    '[1, "b", 2.5]',
    "123456789012345678901",
]


@pytest.mark.parametrize(
    ("read", "expected"),
    [
        (json_values.as_string, {'"7"': "7"}),
        (
            json_values.as_text,
            {'"7"': "7", "7": "7", "123456789012345678901": "123456789012345678901"},
        ),
        (json_values.as_long, {"7": 7}),
        (json_values.as_boolean, {"true": True}),
        (json_values.as_money, {"7": 7, "7.0": 7, "1e2": 100}),
    ],
)
def test_json_type_mismatch_returns_null(spark, read, expected):
    payloads = [f'{{"A": 0, "a": {value}}}' for value in JSON_VALUES]
    actual = evaluate_on_payloads(
        spark, payloads, read(json_values.get_field("document", "a"))
    )
    assert actual == [expected.get(value) for value in JSON_VALUES]
