import struct
from datetime import datetime

from geomart.functions import keys
from tests.support import evaluate_column

NAMES = [
    ("ab", "c"),
    ("a", "bc"),
    ("abc", ""),
    ("abc", None),
    (None, "abc"),
    (None, None),
    ("Süd", "Quai é"),
]
NAME_PAIR_TYPE = "struct<district:string,neighborhood:string>"


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute MurmurHash3 x86_32, except that each tail byte is mixed in as a full sign-extended block."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for block in struct.unpack(f"<{len(data) // 4}i{len(data) % 4}b", data):
        state = (
            rotate_left(state ^ (rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593), 13)
            * 5
            + 0xE6546B64
        ) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 if state >= 2**31 else state


def test_neighborhood_id_is_unique_per_name_pair(spark):
    ids = evaluate_column(
        spark,
        keys.neighborhood_id("value.district", "value.neighborhood"),
        NAMES,
        NAME_PAIR_TYPE,
    )
    assert len(set(ids) - {None}) == len(NAMES)


def test_legacy_neighborhood_id_hashes_concatenated_names(spark):
    ids = evaluate_column(
        spark,
        keys.legacy_neighborhood_id("value.district", "value.neighborhood"),
        NAMES,
        NAME_PAIR_TYPE,
    )
    assert ids == [
        42 if None in names else murmur3("".join(names).encode()) for names in NAMES
    ]
    assert ids[0] == ids[1]


def test_date_id_is_unique_per_timestamp_including_null(spark):
    times = [
        None,
        datetime(1970, 1, 1),
        datetime(1970, 1, 1, microsecond=1),
        datetime.max,
    ]
    assert len(
        set(evaluate_column(spark, keys.date_id("value"), times, "timestamp_ntz"))
        - {None}
    ) == len(times)
