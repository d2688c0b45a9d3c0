import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfwork.llm.packing import (
    PackingConfig,
    karmarkar_karp_partition,
    pack,
    build_padded_sequences,
)
from shelfwork.llm.queries import packed_pieces
from shelfwork.llm.tables import read_table
from shelfwork.llm.tokenizing import Encoder, read_tokenizer
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, sort_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0　\x85\x1c\0'.é1a𝄞",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_encoder_matches_reference_tokenizer(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


@pytest.mark.parametrize("unit", ["ab", " \n", "漢"])
def test_encoder_handles_long_repetitive_text(encoder, ids_of, unit):
    assert encoder.encode(unit * 100_000).tolist() == ids_of(unit * 100_000)


def test_encoder_supports_word_bpe_tokenizer():
    tokenizer_json = read_tokenizer(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    token_ids = Encoder(tokenizer_json).encode("Two  Words")
    expected = Tokenizer.from_str(tokenizer_json).encode(
        "Two  Words", add_special_tokens=False
    )
    assert token_ids.tolist() == expected.ids


@pytest.mark.parametrize(
    ("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11]), (1, [30])]
)
def test_karmarkar_karp_matches_known_partitions(count, loads):
    assert (
        sorted(load for load, _ in karmarkar_karp_partition([8, 7, 6, 5, 4], count))
        == loads
    )


def test_sequence_count_grows_to_avoid_overflow_within_padding_limit():
    assert len(PackingConfig(capacity=10, max_padding=1).arrange([6, 6, 6])) == 3
    assert len(PackingConfig(capacity=10, max_padding=0).arrange([6, 6, 6])) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=40))
def test_packs_each_token_exactly_once_within_capacity(lengths):
    sequences = PackingConfig(capacity=16).arrange(lengths)
    assert all(0 < sum(size for *_, size in pieces) <= 16 for pieces in sequences)
    packed_tokens = [
        (n, start + i)
        for pieces in sequences
        for n, start, size in pieces
        for i in range(size)
    ]
    assert sorted(packed_tokens) == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]


def test_edge_case_rows_round_trip_through_padded_sequences(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 20_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    rows += [(n, generate_text(n, n)) for n in range(5, 90)]
    pieces_df = pack(
        make_documents_df(spark, rows),
        packing=PackingConfig(capacity=96),
        batch_bytes=60_000,
    )
    sequences = {}
    for sequence_id, n_tokens, content in collect_sorted(
        build_padded_sequences(pieces_df, 96)
    ):
        sequences[sequence_id] = np.frombuffer(content, "<u4").tolist()
        assert len(sequences[sequence_id]) == (
            n_tokens if n_tokens.bit_count() == 1 else 96
        )
    placements = collect_sorted(
        pieces_df, "doc_id", "start", "length", "sequence_id", "offset"
    )
    assert sort_rows(
        (doc_id, start + n, sequences[sequence_id][offset + n])
        for doc_id, start, length, sequence_id, offset in placements
        for n in range(length)
    ) == sort_rows(
        (n, *token) for n, text in rows for token in enumerate([*ids_of(text), 1])
    )


def test_empty_input(spark):
    assert pack(make_documents_df(spark, [])).count() == 0


def test_sample_documents(spark, sample, ids_of):
    rows = collect_sorted(read_table(spark, sample, "documents"), "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in rows
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        packed_pieces(spark, sample).collect(), key=lambda piece: piece.offset
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.985 * 2048 * len(sequence_lengths)
    )
