"""Tests for SQL expression helpers against hand-computed values or exact Python arithmetic."""

import csv
import io
import random
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from tillhouse.functions import all_matching_labels, first_matching_label, sql_literals
from tillhouse.functions.csv_text import line_fields, text_lines
from tillhouse.functions.dates import calendar_fields, format_timestamp_millis
from tillhouse.functions.json_text import parse_json_object
from tillhouse.functions.numbers import money_total, deterministic_sum, rounded_ratio
from tillhouse.functions.parsing import (
    parse_amount,
    parse_date,
    parse_flag,
    parse_integer,
    parse_time,
)
from tillhouse.functions.text import WHITE_SPACE, cleaned, short_label, stripped

TEXT_CASES = {
    cleaned: {" a b ": "a b", "  ": None, "\ta": "\ta", None: None},
    stripped: {"\t\u00a0a b\u3000\n": "a b", "\u2028": None, "\u200b": "\u200b"},
    short_label: {"x" * 18: "x" * 18, "abcdefghijklmnopqrs": "abcdefgh…opqrs"},
    parse_flag: {"TRUE": True, "1": True, "False": False, "0": False, "yes": None},
    parse_integer: {
        "-007": -7,
        "1234567890": None,
        "2.0": None,
        "+1": None,
        "1\n": None,
    },
    parse_amount: {
        "-4.5": Decimal("-4.50"),
        "4.505": None,
        "1e2": None,
        ".5": None,
        "$4": None,
    },
    parse_date: {
        "29-02-2024": date(2024, 2, 29),
        "29-02-2023": None,
        "2024-02-29": None,
    },
    parse_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T00:00:00.5+05:30": datetime(2023, 12, 31, 18, 30, 0, 500_000),
        "2024-01-01T06:00:00-18:00": datetime(2024, 1, 2),
        "2024-01-01T06:00:00-18:01": None,
        "2024-02-30T00:00:00Z": None,
        "2024-01-01": None,
    },
    text_lines: {"\ufeffa\r\n\n b\rc\n": ["a", " b\rc"], "": []},
    line_fields: {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '"a': None,
        'a"b': None,
        '"a"b': None,
    },
}


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("formula", TEXT_CASES, ids=lambda formula: formula.__name__)
def test_text_expression(spark, settings, formula, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = TEXT_CASES[formula]
    assert evaluate(spark, formula("x"), cases) == list(cases.values())


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    python_whitespace = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(WHITE_SPACE) == python_whitespace - separators


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, line_fields("x"), buffer.getvalue().splitlines()) == records


def test_sql_literals_escape_special_characters(spark):
    strings = [
        "o'hara",
        "back\\slash\\",
        "${spark.app.name}",
        "{x}\n\x00",
        "'); --",
        "é🌶",
        "",
    ]
    assert evaluate(spark, f"array({sql_literals(strings)})", [None]) == [strings]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(2)
    pairs = [(1, 8), (-1, 8), (0, 3), (5 * 10**14 - 1, 10**17), (10**15, 1)]
    pairs += [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(300)]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (Decimal(num) / denom).quantize(Decimal("0.01")) for num, denom in pairs
        ]
    actual = evaluate(
        spark, rounded_ratio("x[0]", "x[1]"), [*pairs, (1, 0)], "array<bigint>"
    )
    assert actual == [*expected, None]


def test_money_total_is_exact(spark):
    amounts = [Decimal("9999999999.99")] * 1000 + [
        Decimal("-0.01"),
        Decimal("0.10"),
        None,
    ]
    total = sum(filter(None, amounts))
    assert evaluate(spark, money_total("x"), amounts, "decimal(18,2)") == [total]
    assert evaluate(spark, money_total("x"), [], "decimal(18,2)") == [0]


def test_deterministic_sum_is_order_independent(spark):
    terms = [0.1, 0.2, 0.3, 700.7, -0.000001]
    forward_sum, reverse_sum = (
        evaluate(spark, deterministic_sum("x"), values, "double")
        for values in (terms, terms[::-1])
    )
    assert forward_sum == reverse_sum == [pytest.approx(sum(terms))]


def test_timestamps_are_truncated_to_milliseconds(spark):
    timestamps = [datetime(2024, 3, 10, 2, 59, 59, 999_999), datetime(2024, 1, 1)]
    assert evaluate(
        spark, format_timestamp_millis("x"), timestamps, "timestamp_ntz"
    ) == [
        "2024-03-10 02:59:59.999",
        "2024-01-01 00:00:00.000",
    ]


def test_calendar_fields_use_iso_week_and_calendar_year(spark):
    struct_expr = f"struct({', '.join(calendar_fields('x').values())})"
    assert evaluate(
        spark, struct_expr, [date(2021, 1, 3), date(2024, 12, 30)], "date"
    ) == [
        (2021, 1, 53, "Sunday", True),
        (2024, 12, 1, "Monday", False),
    ]


def test_labels_preserve_declaration_order(spark):
    conditions = {"SMALL": "x < 5", "EVEN": "x % 2 = 0"}
    assert evaluate(spark, all_matching_labels(conditions), [2, 7, None], "int") == [
        [*conditions],
        [],
        [],
    ]
    assert evaluate(
        spark, first_matching_label(conditions, "OTHER"), [2, 7], "int"
    ) == ["SMALL", "OTHER"]


def test_json_parsing_requires_single_complete_object(spark):
    # The malformed documents are synthetic test data.
    malformed = ['{"a": 1', '{"a": 1} x', '{"a": 1},{}', '[{"a": 1}]', ""]
    documents = [' {"a": 1}\n', '{"a": "one"}', *malformed]
    assert evaluate(spark, parse_json_object("x", "a int"), documents) == [
        (1,),
        (None,),
        *[None] * 5,
    ]
