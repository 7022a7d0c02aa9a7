from datetime import date, datetime

from geomart.functions import clock
from geomart.functions.columns import floor_div, named_struct
from tests.support import evaluate_column

TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2021, 1, 1, 23, 59, 59, 999999),
    datetime(2024, 12, 30),
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 31, 23),
]


def test_calendar_fields_ignore_session_time_zone(spark):
    actual = evaluate_column(
        spark,
        named_struct(**clock.calendar_fields("value")),
        [*TIMES, None],
        "timestamp_ntz",
    )
    expected = [
        (
            *t.timetuple()[:6],
            t.isoweekday() % 7 + 1,
            t.isocalendar().week,
            f"{t:%A}",
            f"{t:%B}",
            (t.month + 2) // 3,
        )
        for t in TIMES
    ]
    assert list(map(tuple, actual)) == [*expected, (None,) * 11]


def test_microsecond_conversion_round_trips_exactly(spark):
    micros = [clock.duration_to_micros(time - datetime(1970, 1, 1)) for time in TIMES]
    assert (
        evaluate_column(spark, clock.to_micros("value"), TIMES, "timestamp_ntz")
        == micros
    )
    assert evaluate_column(spark, clock.from_micros("value"), micros, "bigint") == TIMES


def test_elapsed_ignores_dst_transitions(spark):
    hours = clock.elapsed(
        clock.timestamp_ntz_literal(date(2024, 3, 10)), "value", clock.HOUR
    )
    assert evaluate_column(
        spark,
        hours,
        [datetime(2024, 3, 11), datetime(2024, 3, 9, 23, 30)],
        "timestamp_ntz",
    ) == [24, -0.5]


def test_floor_div_is_exact_and_rounds_down(spark):
    numbers = [-15, -14, -1, 0, 6, 7, 2**62 + 1]
    assert evaluate_column(spark, floor_div("value", 7), numbers, "bigint") == [
        number // 7 for number in numbers
    ]
