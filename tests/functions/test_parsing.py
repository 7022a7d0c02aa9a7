"""Tests for string parsing. All malformed values are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from geomart.functions.parsing import (
    from_strict_json,
    is_number,
    get_json_field,
    to_coordinate,
    to_wall_time,
)
from geomart.session import setting
from tests.support import evaluate_column

TIMES = {
    "2023-04-05T13:20:07.000": datetime(2023, 4, 5, 13, 20, 7),
    "2023-04-05 13:20": datetime(2023, 4, 5, 13, 20),
    " \t2023-04-05\r\n": datetime(2023, 4, 5),
    "2023-04": datetime(2023, 4, 1),
    "2023": datetime(2023, 1, 1),
    "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
    "2023-04-05T13:20:00-07:00": datetime(2023, 4, 5, 13, 20),
    "2023-04-05T13:20:00.9999999": datetime(2023, 4, 5, 13, 20, 0, 999999),
    **dict.fromkeys(
        [
            "04/05/2023 13:20",
            "2023-02-30",
            "2023-4-5",
            "2023-04-05T13",
            "2023-04-05T24:00",
            "13:20",
        ]
    ),
    **dict.fromkeys(
        ["2023-04-05T13:20Z", "2023-04-05T13:20:00Nowhere", "now", "epoch", "", None]
    ),
}

COORDINATES = {
    "-141.25": Decimal("-141.25"),
    " +.5\t": Decimal("0.5"),
    "44.": Decimal(44),
    "4.45e1": Decimal("44.5"),
    "0E-8": Decimal(0),
    "1e-99999999": Decimal(0),
    "-1.000000000000000000005": Decimal("-1.00000000000000000001"),
    "99999.9": Decimal("99999.9"),
    **dict.fromkeys(
        [
            "100000",
            "99999.999999999999999999999",
            "1e99999999",
            "nan",
            "-Infinity",
            "1_000",
            "1.5d",
        ]
    ),
    **dict.fromkeys(["44,5", "4 4", ".", "0x1p3", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parser, cases", [(to_wall_time, TIMES), (to_coordinate, COORDINATES)]
)
def test_parsers_return_value_or_null_regardless_of_ansi_mode(
    spark, parser, cases, ansi
):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert dict(zip(cases, evaluate_column(spark, parser("value"), cases))) == cases


def is_python_float(text: str | None) -> bool:
    try:
        float(text)
    except (TypeError, ValueError):
        return False
    return True


def test_is_number_matches_python_float(spark):
    rng = random.Random(0)
    tokens = [
        *"0123456789",
        *"..__++--eE",
        " ",
        "\n",
        "\xa0",
        "٣",
        "d",
        "f",
        ",",
        "x",
        "nan",
        "INF",
        "inity",
    ]
    texts = [
        None,
        *("".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(20_000)),
    ]
    results = evaluate_column(spark, is_number("value"), texts)
    assert [
        text
        for text, result in zip(texts, results)
        if result is not is_python_float(text)
    ] == []


def test_long_input_does_not_overflow_regex_stack(spark):
    texts = ["1" * 200_000, "1_" * 100_000 + "1", "1" * 200_000 + "x"]
    assert evaluate_column(spark, is_number("value"), texts) == [True, True, False]


def test_from_strict_json_rejects_input_that_from_json_accepts(spark):
    texts = [
        '[{"a": "x"}]',
        " [] ",
        '{"a": "x"}',
        "[] junk",
        "[], []",
        "[{'a': 'x'}]",
        '[{"a": "x"}',
        "",
        None,
    ]
    parsed = evaluate_column(
        spark, from_strict_json("value", "array<struct<a:string>>")["a"], texts
    )
    assert parsed == [["x"], [], *[None] * 7]


def test_get_json_field_is_case_sensitive(spark):
    assert evaluate_column(
        spark,
        get_json_field("value", "KEY", "string"),
        ['{"KEY": "a"}', '{"key": "b"}'],
    ) == ["a", None]
