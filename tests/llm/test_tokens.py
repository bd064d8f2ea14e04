"""Tests for encoding, sequence packing and wavelet shards, using the tokenizer as the reference."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_words
from tests.support import row_multiset
from tidemill.llm import queries, tokens
from tidemill.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from tidemill.llm.token_shards import write_token_shards
from tidemill.llm.tokens import CachingEncoder, default_tokenizer_path
from tidemill.llm.wavelet import WaveletMatrix

ROWS = [
    *((i * 37 % 101, " ".join(random_words(i, 3 * i))) for i in range(60)),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　'sa1.é漢😀<",
    "  ",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(Path(default_tokenizer_path()).read_text(encoding="utf-8"))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["sliced away", *texts], pa.string())[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_CHUNKS", 5)
    for _, text in ROWS[:20]:
        assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(path))
        .encode("Two  Words\nhere", add_special_tokens=False)
        .ids
    )
    assert encode_texts(
        CachingEncoder(path.read_text(encoding="utf-8")), ["Two  Words\nhere"]
    ) == [[*expected, 0]]


def test_packing_swaps_shortest_piece_for_better_fitting_pair():
    # Greedy packing alone would need three sequences: 5 + 4, 4 + 3 + 2 and 2.
    assert list(best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)) == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@given(st.lists(st.integers(1, 50), max_size=80))
def test_each_piece_is_packed_once_within_capacity(lengths):
    sequences = list(best_two_fit(np.array(lengths, int), 50))
    assert Counter(length for sequence in sequences for length in sequence) == Counter(
        lengths
    )
    assert all(0 < sum(sequence) <= 50 for sequence in sequences)


@pytest.mark.parametrize("length", [0, 11])
def test_rejects_out_of_range_piece_length(length):
    with pytest.raises(ValueError, match="1 to 10"):
        list(best_two_fit(np.array([3, length]), 10))


@pytest.mark.usefixtures("many_partitions")
def test_sequences_contain_each_piece_at_its_offset(frame, ids_of):
    packed = pack_pieces(
        tokenize_and_split(documents(frame, ROWS), capacity=256),
        capacity=256,
        pieces_per_group=200,
    )
    expected = []
    for doc_id, text in ROWS:
        ids = ids_of(text)
        boundaries = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (doc_id, piece, start, end - start, ids_to_bytes(ids[start:end]))
            )
    pieces = packed.collect()
    assert row_multiset(piece[:5] for piece in pieces) == row_multiset(expected)

    sequences = {
        row.sequence_id: row.token_ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.token_ids) for p in pieces
    )
    assert sum(map(len, sequences.values())) == sum(
        len(piece.token_ids) for piece in pieces
    )
    assert max(map(len, sequences.values())) == 4 * 256


def test_corpus_packing_is_near_optimal_contiguous_and_deterministic(
    spark, typical, ids_of
):
    pieces = queries.packed_sequences(spark, typical.folder).collect()
    ids = {
        doc_id: ids_of(text)
        for doc_id, text in typical.rows("SELECT doc_id, text FROM documents")
    }
    assert all(
        p.ids_crc32
        == zlib.crc32(ids_to_bytes(ids[p.doc_id][p.start : p.start + p.length]))
        for p in pieces
    )

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sum(sequence_lengths.values()) == sum(map(len, ids.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1
    assert row_multiset(
        queries.packed_sequences(spark, typical.folder)
    ) == row_multiset(pieces)


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize("largest", [0, 5, 50_256, 200_000])
def test_wavelet_matrix_matches_list_operations(length, largest):
    rng = random.Random(length)
    alphabet = [0, largest, *(rng.randint(0, largest) for _ in range(6))]
    ids = rng.choices(alphabet, k=length)
    matrix = WaveletMatrix.from_bytes(
        length, WaveletMatrix.build(np.array(ids, np.uint32)).to_bytes()
    )
    assert matrix.decode().tolist() == matrix.access(np.arange(length)).tolist() == ids
    for token_id in [*alphabet, 3, -1, 1 << 20]:
        assert matrix.count(token_id) == ids.count(token_id)
        assert matrix.occurrences(token_id).tolist() == [
            i for i, value in enumerate(ids) if value == token_id
        ]


@pytest.mark.usefixtures("many_partitions")
def test_shards_round_trip_and_support_token_counts_and_lookups(frame, ids_of, output):
    shards = write_token_shards(documents(frame, ROWS), output, shard_tokens=700)
    rows = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert row_multiset((row.doc_id, row.token_ids) for row in rows) == row_multiset(
        (i, ids_to_bytes(ids_of(text))) for i, text in ROWS
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(i for i, _ in ROWS if i is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert len(list(Path(output).glob("*.zstd.parquet"))) > 10

    corpus = np.frombuffer(b"".join(row.token_ids for row in rows), "<u4").tolist()
    assert (
        sorted(map(tuple, shards.tokens_between(5, 9000).collect()))
        == list(enumerate(corpus))[5:9000]
    )
    assert dict(shards.counts([0, 77, 50_000]).collect()) == {
        token: corpus.count(token) for token in (0, 77, 50_000)
    }
    assert row_multiset(shards.occurrences(0)) == row_multiset(
        (r.start + r.n_tokens - 1, r.doc_id, r.n_tokens - 1) for r in rows
    )


def test_all_documents_round_trip_through_shards(spark, typical, ids_of):
    expected, start = [], 0
    for doc_id, text in typical.rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert row_multiset(
        queries.token_shard_documents(spark, typical.folder)
    ) == row_multiset(expected)


def test_empty_input_produces_no_pieces_or_shards(frame, output):
    assert pack_pieces(tokenize_and_split(documents(frame, []))).isEmpty()
    assert write_token_shards(documents(frame, []), output).documents().isEmpty()
