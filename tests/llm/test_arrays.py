import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from geomart.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    lookup_sorted,
    batch_by_size,
    split_on_whitespace,
    split_into_terms,
)
from tests.llm.support import split_words


def decode_tokens(vocabulary: pa.Array, token_ids: Ragged) -> list[list[str]]:
    return [vocabulary.take(token_ids[i]).to_pylist() for i in range(len(token_ids))]


@given(st.lists(st.text("ab é\t\n\x0b\x0c\r\x1c\x85 ", max_size=12), max_size=6))
def test_words_are_split_on_ascii_whitespace_only(texts):
    assert decode_tokens(*split_on_whitespace(pa.array(["skipped", *texts])[1:])) == [
        split_words(text) for text in texts
    ]


def test_terms_are_lowercase_alphanumeric():
    texts = pa.array(["«Été»,x—Y2 ...", "", "!!!", "a"])
    assert decode_tokens(*split_into_terms(texts)) == [
        ["été", "x", "y2"],
        [],
        [],
        ["a"],
    ]


@given(st.lists(st.integers(0, 20), max_size=30))
def test_batches_cover_all_items_and_only_single_item_batches_exceed_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in batch_by_size(np.array(sizes, int), 10)
    ]
    assert [size for batch in batches for size in batch] == sizes
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


def test_lookup_sorted_returns_array_length_for_missing_keys():
    assert lookup_sorted(np.array([2, 5, 9]), np.array([9, 1, 5, 10, 3])).tolist() == [
        2,
        3,
        1,
        3,
        3,
    ]
    assert lookup_sorted(np.array([], int), np.array([1])).tolist() == [0]


@given(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=5), max_size=5))
def test_ragged_pack_unpack_round_trips(lists):
    values = np.array([number for numbers in lists for number in numbers], np.int64)
    unpacked = Ragged.unpack(
        Ragged(values, lengths_to_offsets([len(numbers) for numbers in lists])).pack()
    )
    assert [unpacked[i].tolist() for i in range(len(unpacked))] == lists
