import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linkscope.llm import queries
from linkscope.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from linkscope.llm.packing_plan import plan_sequences, round_up_lengths
from linkscope.llm.tables import load_table
from linkscope.llm.tokens import build_encoder
from tests.llm.support import make_documents_df, random_sentence, with_clashing_columns
from tests.support import sort_rows, rows

EDGE_CASE_FRAGMENTS = [*" \n\t\xa0 \x85\x1c\0'.[]é语😀", "  ", "'s", "the", "12"]


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def make_reference_encoder(filename):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of():
    return make_reference_encoder("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    return build_encoder(read_tokenizer_definition("byte_bpe_50k.json"))


def reference_pieces(doc_id, token_ids, capacity):
    token_ids = [*token_ids, 2]
    ends = list(range(len(token_ids), 0, -capacity))[::-1]
    return [
        (
            doc_id,
            piece,
            start,
            end - start,
            np.array(token_ids[start:end], "<u4").tobytes(),
        )
        for piece, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that sequence IDs and piece offsets are contiguous."""
    length_by_sequence = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    assert list(length_by_sequence) == list(range(len(length_by_sequence)))
    return list(length_by_sequence.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]), max_size=25
        ).map("".join),
        max_size=4,
    )
)
def test_word_by_word_encoding_matches_reference_tokenizer(encode, ids_of, texts):
    assert encode(pa.array(["skipped", "x", *texts]).slice(1)).to_pylist() == [
        *map(ids_of, ["x", *texts])
    ]


def test_special_tokens_are_recognized_unless_escaped(encode):
    text = pa.array(["a <|endoftext|> b"])
    assert encode(text).to_pylist() == [[64, 220, 50256, 275]]
    (escaped_ids,) = build_encoder(
        read_tokenizer_definition("byte_bpe_50k.json"), escape_special=True
    )(text).to_pylist()
    assert len(escaped_ids) == 9 and 50256 not in escaped_ids


def test_encoder_handles_long_whitespace_runs_and_other_tokenizer_types(encode, ids_of):
    assert encode(pa.array(["\n" * 200_000])).to_pylist() == [ids_of("\n" * 200_000)]
    word_bpe_file = "word_bpe_49k.json"
    assert build_encoder(read_tokenizer_definition(word_bpe_file))(
        pa.array([random_sentence(0), ""])
    ).to_pylist() == [make_reference_encoder(word_bpe_file)(random_sentence(0)), []]


def test_lengths_round_up_within_equal_sized_groups():
    assert round_up_lengths({90: 1, 80: 3, 70: 1, 60: 4}, groups=3) == {
        90: 3,
        80: 3,
        60: 3,
    }


def test_plan_is_optimal_where_best_fit_decreasing_needs_20_percent_more():
    runs = plan_sequences(
        {51: 6000, 27: 6000, 26: 6000, 23: 12_000}, capacity=100, groups=5, small=10
    )
    assert sum(run.sequences for run in runs) == 9000


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 40) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_plan_assigns_every_piece_once_within_capacity(histogram, num_groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 64, num_groups, small=16):
        assert run.sequences > 0 and 0 < sum(run.lengths) <= 64
        assigned_counts.update(
            {
                length: count * run.sequences
                for length, count in Counter(run.lengths).items()
            }
        )
    assert assigned_counts == histogram


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    records = [
        (None, None),
        (1, ""),
        (2, " a" * 31),
        (3, " a" * 32),
        (4, " a" * 63),
        (5, random_sentence(0, 20_000)),
    ]
    records += [(6, "the same row")] * 40 + [
        (10 + size, random_sentence(size, size)) for size in range(30)
    ]
    config = PackingConfig(capacity=32, groups=4)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_clashing_columns(make_documents_df(spark, records)), config
        ),
        config,
    )
    expected = sort_rows(
        piece
        for doc_id, text in records
        for piece in reference_pieces(doc_id, ids_of(text), 32)
    )
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    assert max(sequence_lengths(packed_df)) == 32
    unpacked = [
        (doc_id, piece.tobytes())
        for _, token_bytes, doc_ids, lengths in rows(assemble_sequences(packed_df))
        for doc_id, piece in zip(
            doc_ids, np.split(np.frombuffer(token_bytes, "<u4"), np.cumsum(lengths))
        )
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[-1]) for piece in expected)


def test_corpus_packing_efficiency_exceeds_99_percent(spark, data_dir, ids_of):
    packed_df = queries.packed_pieces(spark, data_dir)
    records = rows(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    pieces = [
        piece
        for doc_id, text in records
        for piece in reference_pieces(doc_id, ids_of(text), 1024)
    ]
    assert rows(packed_df.drop("sequence_id", "offset")) == [
        (*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces
    ]
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 1024 and sum(lengths) > 0.99 * 1024 * (len(lengths) - 1)


def test_empty_input_returns_no_rows(spark):
    assert rows(pack_pieces(tokenize_into_pieces(make_documents_df(spark, [])))) == []


def test_rejects_pieces_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 1025 AS length"))
