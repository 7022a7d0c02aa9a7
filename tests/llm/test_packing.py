import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from geomart.llm.packing import assemble_sequences, pack_bins, pack_pieces
from geomart.llm.tokens import tokenize_documents, get_tokenizer_path
from geomart.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    edge_case_rows,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_row_counts


def min_bins_for_large_items(lengths: tuple[int, ...], capacity: int) -> int:
    if not lengths:
        return 0
    first, *rest = lengths
    remainders = [rest] + [
        rest[:n] + rest[n + 1 :]
        for n, other in enumerate(rest)
        if first + other <= capacity
    ]
    return 1 + min(
        min_bins_for_large_items(tuple(remainder), capacity) for remainder in remainders
    )


def assert_gapless(packed_rows, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    return len(sequences)


@given(st.lists(st.integers(11, 30), max_size=8))
def test_large_items_are_packed_optimally(lengths):
    assert len(pack_bins(lengths, 30)) == min_bins_for_large_items(tuple(lengths), 30)


@given(st.lists(st.integers(0, 30), max_size=40))
def test_every_item_is_placed_once_and_no_bin_overflows(lengths):
    bins = pack_bins(lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in items) <= 30 for items in bins)


def test_small_items_are_placed_by_best_fit():
    lengths = [20, 24, 16, 12, 6, 10, 2]
    assert [[lengths[item] for item in items] for items in pack_bins(lengths, 30)] == [
        [24, 6],
        [20, 10],
        [16, 12, 2],
    ]


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, vocabulary):
    rng = random.Random(2)
    alphabet = [*"aB 's\t\n\x0b\x1c\x85 ́İΣ12!.😀", "<|endoftext|>", "'ll"]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(90)))) for n in range(200)
    ] + edge_case_rows()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 32)):
            chunk = token_ids[start : start + 32]
            expected[
                doc_id, piece_index, start, len(chunk), np.array(chunk, "<u4").tobytes()
            ] += 1
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    assert (
        collect_row_counts(
            tokenize_documents(docs_df, get_tokenizer_path(vocabulary), capacity=32)
        )
        == expected
    )


def test_null_and_blank_texts_produce_only_eos_token(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (3, " ")])
    pieces_df = tokenize_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), end_id=7
    )
    assert collect_row_counts(pieces_df, "length", "ids") == {(1, b"\7\0\0\0"): 3}


def test_sequences_are_nearly_full_and_preserve_every_piece(spark):
    rng = random.Random(3)
    docs_df = make_documents_df(
        spark,
        [(n, random_text(rng, int(rng.expovariate(1 / 40)))) for n in range(900)]
        + edge_case_rows()[:5],
    )
    pieces_df = tokenize_documents(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), capacity=128
    )
    packed_df = pack_pieces(pieces_df, capacity=128, pieces_per_shard=400)
    rows = packed_df.collect()
    assert assert_gapless(rows, 128) <= 1.02 * math.ceil(
        sum(row.length for row in rows) / 128
    )
    assert collect_row_counts(packed_df, *pieces_df.columns) == collect_row_counts(
        pieces_df
    )
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = create_small_df(
        spark, [(n, n % 7 + 1) for n in range(300)], "doc_id long, length int"
    )
    assert collect_row_counts(pack_pieces(pieces_df, 10, 100)) == collect_row_counts(
        pack_pieces(pieces_df.repartition(5), 10, 100)
    )


def test_heavily_duplicated_pieces_do_not_skew_shards(spark):
    packed_rows = pack_pieces(
        create_small_df(spark, [(1, 5)] * 4000, "doc_id long, length int"), 10, 500
    ).collect()
    assert 2000 <= assert_gapless(packed_rows, 10) <= 2004
    assert max(Counter(row.sequence_id >> 32 for row in packed_rows).values()) < 700


def test_invalid_lengths_get_null_offset_and_other_columns_are_preserved(spark):
    pieces_df = create_small_df(
        spark, [(None, 10), (2, None), (3, 11), (4, -1)], "doc_id long, length int"
    )
    packed_df = pack_pieces(with_colliding_columns(pieces_df), capacity=10)
    expected = [
        (None, 0, "own tie"),
        (2, None, "own tie"),
        (3, None, "own tie"),
        (4, None, "own tie"),
    ]
    assert collect_row_counts(packed_df, "doc_id", "offset", "tie") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_documents(
                make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
            )
        ).collect()
        == []
    )
