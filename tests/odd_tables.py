"""Small raw test tables with many edge cases. All data, including the corrupted text, is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

from geomart.feeds import CRIME, FIRE
from tests.support import (
    Ring,
    call,
    crime,
    feature,
    feature_collection,
    multipolygon,
    page,
    polygon,
    rectangle,
    make_shifted_crime_record,
)

# Coordinates are in units of 1/128 degree from this origin, so boundaries are exactly representable as doubles.
_WEST, _SOUTH, _UNITS_PER_DEGREE = -10, 50, 128

# Event times cluster around edge cases: pre-1970, a year's first ISO week, a daylight saving gap, and month ends.
_PEAK_TIMES = [
    datetime(1969, 12, 31, 23, 40),
    datetime(2022, 1, 2, 23, 30),
    datetime(2023, 3, 10, 8),
    datetime(2024, 3, 10, 2, 10),
    datetime(2024, 3, 24, 2, 10),
    datetime(2024, 4, 9, 2, 10),
    datetime(2024, 10, 31, 23, 30),
    datetime(2024, 11, 30, 23, 30),
    datetime(2024, 12, 20, 9),
]
_LANDING_LAGS = [
    timedelta(hours=hours)
    for hours in (1, 1, 1, 2, 24, 25, 24 * 7, 24 * 7 + 1, 24 * 40, -24 * 90)
]

_HOUSE_ADDRESSES = [
    "12 Mill Rd",
    "12  mill\trd ",
    "120 MILL RD",
    "199 Mill Rd , rear",
    '7 "Old" Dock\\St',
    "5 Café Ln\nGate 2",
]
_BLOCK_ADDRESSES = [
    "1XX BLOCK OF MILL RD",
    " 1xx block of Mill Rd",
    "0XX BLOCK OF MILL RD",
    "XX BLOCK OF DOCK ST",
]
_INVALID_ADDRESSES = [None, "", " \t", "1234567890 Long Rd"]
_EDGE_CASE_TIMES = [
    "2024",
    "2024-05",
    " 2024-05-06 ",
    "2024-05-06 07:08",
    "2024-05-06T07:08:09.1234567Z",
    "2023-02-30",
]
_EDGE_CASE_TIMES += [
    "2024-05-06T07:08:09+02:00",
    "04/05/2023 13:20",
    "2024-5-6",
    "unknown",
    "",
    None,
]
_EDGE_CASE_NUMBERS = [
    "0E-8",
    " 5.00078125e1 ",
    "nan",
    "-Infinity",
    "1_000",
    "1.5d",
    "44,5",
    "123456.1",
    "WITHHELD",
    "",
    None,
]


def _ring(vertices: Ring) -> Ring:
    return [
        [_WEST + x / _UNITS_PER_DEGREE, _SOUTH + y / _UNITS_PER_DEGREE]
        for x, y in vertices
    ]


def _box(*bounds: float) -> Ring:
    return _ring(rectangle(*bounds))


_DOCK = polygon(_box(2, 0, 4, 2))
_BOW_TIE = polygon(_ring([[4, 3], [6, 4], [6, 3], [4, 4], [4, 3]]))
_INVALID_GEOMETRIES = [
    None,
    _DOCK[:30],
    "[1, 2]",
    '{"type": "Point", "coordinates": [-10, 50]}',
    '{"type": "Polygon", "coordinates": []}',
    '{"type": "Polygon"}',
    json.dumps({"type": "MultiPolygon", "coordinates": [_box(0, 0, 2, 2)]}),
    polygon(_box(0, 0, 2, 2)[:-1]),
    polygon(_ring([[0, 0], [2, 2], [0, 0]])),
]
_FEATURES = [
    feature(1, "North", "Mill", polygon(_box(0, 0, 2, 2), _box(0.5, 0.5, 1, 1))),
    feature(2, "North", "Dock", _DOCK),
    feature(
        3,
        "ab",
        "c",
        polygon(_ring([[2, 0.5], [1, 1.5], [2, 2.5], [3, 1.5], [3, 1.5], [2, 0.5]])),
    ),
    feature(4, "a", "bc", multipolygon([_box(0, 3, 1, 4)], [_box(2, 3, 3, 4)])),
    feature(
        5, "North", "Dock", json.dumps(json.loads(_DOCK), sort_keys=True, indent=1)
    ),
    feature(
        6,
        None,
        "Corner",
        polygon(_ring([[4, 0], [6, 0], [6, 1], [5, 1], [5, 2], [4, 2], [4, 0]])),
    ),
    feature(7, "South", None, polygon(_box(5, 1, 6, 2))),
    feature(8, "South", "Mill", _BOW_TIE),
    feature(9, "North", "Mill", polygon(_box(0, 2, 1, 3))),
]


def _random_point(rng: random.Random) -> tuple[Decimal | None, Decimal | None]:
    """Return a random point. About a third cluster at one hotspot, and many others lie exactly on an edge or vertex."""
    hotspot = (1.75 + rng.choice([0, 0, 0, 1, 2, 3]) / 8, 1.25)
    grid_point = (rng.randint(-2, 26) / 4, rng.randint(-2, 18) / 4)
    x, y = map(Decimal, _ring([rng.choice([hotspot, grid_point, grid_point])])[0])
    edge_cases = [
        (None, y),
        (x, None),
        (Decimal(0), Decimal(0)),
        (y, x),
        (x + 1000, y),
        (Decimal(180), Decimal(90)),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.15 else (x, y)


def _random_times(rng: random.Random) -> tuple[datetime, datetime]:
    """Return an event time and its landing time. Event times are often multiples of ten minutes apart."""
    offset = timedelta(
        minutes=10 * rng.randint(0, 12), microseconds=rng.choice([0, 0, 0, 1])
    )
    event_time = rng.choice(_PEAK_TIMES) + offset
    return event_time, event_time.replace(minute=0, microsecond=0) + rng.choice(
        _LANDING_LAGS
    )


def _random_key(rng: random.Random, prefix: str) -> str | None:
    edge_cases = [None, "", " ", f"{prefix}1 ", f"{prefix.lower()}1", "￮", "\U0001f692"]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.1
        else f"{prefix}{rng.randint(1, 400)}"
    )


def _generate_calls(rng: random.Random, size: int) -> list[dict]:
    def make_record(record_id: int) -> dict:
        (x, y), (event_time, landed_at), (other_x, other_y) = (
            _random_point(rng),
            _random_times(rng),
            _random_point(rng),
        )
        locations = [
            f"POINT ({x} {y})",
            f"POINT ({y} {x})",
            f"POINT ({other_x} {other_y})",
            "POINT(1 2)",
            None,
        ]
        return call(
            record_id,
            _random_key(rng, "F"),
            landed_at=landed_at,
            address=rng.choice(_HOUSE_ADDRESSES * 3 + _INVALID_ADDRESSES),
            type=rng.choice(
                ["Alarm", "Alarm", "alarm ", "Brush", "Car", "Gas", "Rescue", "", None]
            ),
            datetime=None if rng.random() < 0.05 else event_time,
            longitude=x,
            latitude=y,
            report_location=rng.choice(locations),
        )

    return [make_record(record_id) for record_id in range(-5, size - 5)]


def _generate_crimes(rng: random.Random, size: int) -> list[dict]:
    def maybe_corrupt(value: object, edge_cases: list) -> str | None:
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.12 or value is None
            else str(value)
        )

    def make_record(record_id: int) -> dict:
        (x, y), (event_time, landed_at) = _random_point(rng), _random_times(rng)
        report_time, end_time = (
            event_time + timedelta(minutes=rng.choice([-5, 0, 45, 1440, 1441, 9000]))
            for _ in range(2)
        )
        record = crime(
            record_id,
            _random_key(rng, "R"),
            landed_at=landed_at,
            offense_id=rng.choice(["1", "2", "3", None]),
            offense_start_datetime=maybe_corrupt(
                event_time.isoformat(), _EDGE_CASE_TIMES
            ),
            report_datetime=maybe_corrupt(report_time.isoformat(), _EDGE_CASE_TIMES),
            offense_end_datetime=maybe_corrupt(end_time.isoformat(), _EDGE_CASE_TIMES),
            group_a_b=maybe_corrupt("A", ["B", "a", None]),
            offense_parent_group=rng.choice(["THEFT", "THEFT", "ARSON", None]),
            offense_code=rng.choice(["23H", "200", "13A", None]),
            precinct=rng.choice(["N", "S", None]),
            beat=rng.choice(["B1", "B2", "b1", None]),
            _100_block_address=rng.choice(_BLOCK_ADDRESSES * 3 + _INVALID_ADDRESSES),
            longitude=maybe_corrupt(x, _EDGE_CASE_NUMBERS),
            latitude=maybe_corrupt(y, _EDGE_CASE_NUMBERS),
        )
        return make_shifted_crime_record(record) if rng.random() < 0.3 else record

    return [make_record(record_id) for record_id in range(size)]


def _with_redeliveries(rng: random.Random, records: list[dict]) -> list[dict]:
    """Return the records shuffled, with duplicates added. One record makes up about half the rows, creating a hot key."""
    rows = records + rng.sample(records, 20) + [records[7]] * len(records)
    return rng.sample(rows, len(rows))


def _generate_text_records(rng: random.Random, feed_name: str, size: int) -> list[dict]:
    feed, records = (
        (FIRE, _generate_calls(rng, size))
        if feed_name == "fire"
        else (CRIME, _generate_crimes(rng, size))
    )
    return [
        {name: str(row[name]) for name in feed.schema.names if row[name] is not None}
        for row in records
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    page_ids, pages = count(), []

    def make_records(feed: str) -> list[dict]:
        reordered_records = [
            dict(rng.sample(list(record.items()), len(record)))
            for record in _generate_text_records(rng, feed, 4)
        ]
        return [
            *_generate_text_records(rng, feed, 20),
            *reordered_records,
            {"Address": "1 Wrong Case", "latitude": None},
            {},
        ]

    def add_slice(month: int, feed: str, *responses: tuple) -> None:
        slice_key = {
            "run_date": date(2024, month, 1),
            "feed": feed,
            "slice_id": len(pages),
        }
        for page_no, body, status in ((*response, 200)[:3] for response in responses):
            pages.append(
                page(next(page_ids), page_no, body, http_status=status, **slice_key)
            )

    for feed in ("fire", "crime"):
        add_slice(9, feed, (0, make_records(feed)))
        add_slice(
            10,
            feed,
            (0, None, None),
            (0, make_records(feed)),
            (1, make_records(feed)),
            (2, " [ ] "),
            (3, make_records(feed)),
        )
        add_slice(10, feed, (-1, make_records(feed)), (0, []))
        add_slice(11, feed, (0, make_records(feed)), (1, []))
    for body in (
        None,
        "",
        "{}",
        '{"error": "busy"}',
        "[1]",
        "[null]",
        "[[]]",
        '[{"type": "a"}',
        "[] []",
        "[{'a': 1}]",
    ):
        add_slice(11, "crime", (0, make_records("crime")), (1, body), (2, []))
    add_slice(11, "crime", (0, make_records("crime")), (1, []), (1, [], 503))
    add_slice(11, "crime", (1, []))
    add_slice(12, "Fire", (0, make_records("fire")), (1, []))
    return pages


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    def make_extract(
        feed: str, header: list[str], size: int = 8, quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        rows = [
            [record.get(name, "") for name in header]
            for record in _generate_text_records(rng, feed, size)
        ]
        edge_case_rows = [rows[0], rows[1][:3], [*rows[2], "one", "more"], header]
        return [
            format_line(row, quoting) for row in [header, *rows, *edge_case_rows]
        ] + ["", "  ", ",,"]

    fire_columns = FIRE.schema.names
    crime_columns = CRIME.schema.names
    files = {
        "fire_plain.csv": make_extract("fire", fire_columns, 80),
        "fire_quoted 100%+[é].csv": make_extract(
            "fire", fire_columns, quoting=csv.QUOTE_ALL
        ),
        "fire_reordered.csv": make_extract("fire", fire_columns[::-1]),
        "fire_blank_header.csv": ["", *make_extract("fire", fire_columns)[1:]],
        "fire_header_only.csv": [format_line(fire_columns)],
        "fire_upper.CSV": make_extract("fire", fire_columns),
        "fire_unfinished.csv.tmp": make_extract("fire", fire_columns),
        "crime_plain.csv": make_extract("crime", crime_columns, 80),
        "crime_reordered.csv": make_extract(
            "crime", ["note", *crime_columns[::-1]], quoting=csv.QUOTE_ALL
        ),
        "crime_lacking.csv": make_extract(
            "crime", ["BEAT", *crime_columns[:11], *crime_columns[12:]]
        ),
        "crime_twice.csv": ["report_number,beat,beat", "R1,first,second"],
        "crime_no_header.csv": [None, *make_extract("crime", crime_columns)[1:]],
        "permits.csv": ["a,b", "1,2"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
        if text is not None
    ]


def _generate_map_files() -> list[dict]:
    resized = _FEATURES[0] | {"geometry": polygon(_box(0, 0, 2.5, 2))}
    renamed = _FEATURES[2] | {"s_hood": "Quay"}
    invalid_features = [
        {"type": "Feature"},
        {
            "properties": {"S_HOOD": "Spot"},
            "geometry": json.loads(_INVALID_GEOMETRIES[3]),
        },
    ]
    files = {
        "neighborhoods_revised.geojson": feature_collection(
            [resized, renamed, renamed, _FEATURES[1], *_FEATURES[5:]]
        ),
        "odd.draft.geojson": json.dumps({"features": invalid_features}),
        "open_ring.geojson": feature_collection(
            [feature(0, "North", "Open", _INVALID_GEOMETRIES[7])]
        ),
        "cut_off.geojson": feature_collection(_FEATURES)[:-40],
        "empty.geojson": "",
        "no_features.geojson": '{"features": null}',
        "upper.GEOJSON": feature_collection(_FEATURES),
    }
    return [{"file_name": name, "file_text": text} for name, text in files.items()]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = random.Random(seed)
    parcel_geometries = [
        polygon(_box(x / 2, y / 2, x / 2 + 0.375, y / 2 + 0.5))
        for x in range(10)
        for y in range(6)
    ]
    parcel_geometries += [
        parcel_geometries[20],
        polygon(_box(-1, -1, 7, 3), _box(1, 1, 2, 2)),
        polygon(_box(0, 1.24, 6, 1.26)),
        _BOW_TIE,
    ]
    invalid_features = [
        feature(20 + n, "South", "Nowhere", geometry)
        for n, geometry in enumerate(_INVALID_GEOMETRIES)
    ]
    return {
        "fire_calls": _with_redeliveries(rng, _generate_calls(rng, 500)),
        "crime_reports": _with_redeliveries(rng, _generate_crimes(rng, 500)),
        "neighborhoods": _FEATURES + invalid_features,
        "parcels": [
            {
                "parcel_id": parcel_id,
                "land_use": rng.choice(["dwelling", "shop", None]),
                "geometry": geometry,
            }
            for parcel_id, geometry in enumerate(
                parcel_geometries + _INVALID_GEOMETRIES
            )
        ],
        "feed_pages": _generate_pages(rng),
        "csv_lines": _generate_csv_lines(rng),
        "map_files": _generate_map_files(),
    }
