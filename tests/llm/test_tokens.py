"""Tests for token counting and sequence packing against the tokenizer's output on full texts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doorstep.llm import tokens
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text


@pytest.fixture(scope="module")
def word_bpe(tokenizer_dir):
    return f"{tokenizer_dir}/word_bpe_49k.json"


@pytest.fixture(scope="module")
def byte_bpe(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


def encode_full_texts(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


def expected_counts(tokenizer_file, rows):
    rows = list(set(rows))
    return [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, encode_full_texts(tokenizer_file, rows))
    ]


@pytest.mark.parametrize("broadcast", [0, 50, 1_000_000])
def test_counts_are_exact_for_any_broadcast_size(corpus, odd_rows, word_bpe, broadcast):
    rows = [*odd_rows, (odd_rows[3][0], "another text under a used id")]
    counts = tokens.count_tokens(corpus(rows), word_bpe, broadcast)
    assert_rows_equal(counts, expected_counts(word_bpe, rows))


def test_spark_splitting_matches_tokenizer_for_all_regular_chars(corpus, word_bpe):
    regular_chars = re.findall(
        f"[{tokens.REGULAR_CHARS}]", "".join(map(chr, range(0x4E80)))
    )
    rows = [
        (doc_id, f"{c} A{c}b 1{c}{c}. '{c}") for doc_id, c in enumerate(regular_chars)
    ]
    assert_rows_equal(
        tokens.count_tokens(corpus(rows), word_bpe), expected_counts(word_bpe, rows)
    )


def test_token_counts_flag_long_documents(spark, typical_dir, word_bpe):
    table = pq.read_table(f"{typical_dir}/documents.parquet").to_pydict()
    expected = expected_counts(word_bpe, zip(table["doc_id"], table["text"]))
    counts = tokens.token_counts(spark, typical_dir)
    assert counts.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert_rows_equal(counts, [(*row, row[2] > 2048) for row in expected])


def test_encoding_distinct_words_matches_full_text_encoding(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    )
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x1f",
        "é",
        "漢",
        "'s",
        "a",
        "1",
        "<|endoftext|>",
    ]
    texts = st.lists(st.sampled_from(fragments)).map("".join) | st.text() | st.none()

    @settings(deadline=None, database=None, max_examples=300)
    @given(st.lists(texts, min_size=1))
    def check_batch(batch):
        encoded = tokens._encode(
            pa.array(["skipped", *batch])[1:], tokenizer, token_lengths
        )
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encoded] == expected

    check_batch()


@pytest.mark.parametrize("capacity", [1024, 100])
def test_packs_every_token_exactly_once(corpus, odd_rows, byte_bpe, capacity):
    packed = Counter()
    sequences = tokens.pack_sequences(corpus(odd_rows), byte_bpe, capacity).collect()
    for sequence in sequences:
        ids, next_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == next_offset and piece.length > 0
            next_offset += piece.length
            indexed_tokens = enumerate(ids[piece.offset : next_offset], piece.start)
            packed.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
            )
        assert next_offset == len(ids) <= capacity
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert packed == Counter(
        (doc_id, len(ids) + 1, *token)
        for (doc_id, _), ids in zip(odd_rows, encode_full_texts(byte_bpe, odd_rows))
        for token in enumerate([*ids, 0])
    )


def test_harmonic_packing_fills_bins_from_one_size_class(corpus, byte_bpe):
    rng = random.Random(2)
    documents = corpus(
        [(i, generate_text(rng, rng.randint(1, 400))) for i in range(1500)]
    ).coalesce(1)
    sequences = tokens.pack_sequences(documents, byte_bpe).collect()
    harmonic = [
        s for s in sequences if {1024 // p.length for p in s.pieces} == {len(s.pieces)}
    ]
    assert len(harmonic) > 0.95 * len(sequences)
    assert all(len(sequence.ids) / 4 >= 0.97 * 1024 for sequence in harmonic)


def test_manifest_checksums_match_and_padding_is_under_1_percent(
    spark, typical_dir, byte_bpe
):
    table = pq.read_table(f"{typical_dir}/documents.parquet").to_pydict()
    encoded = encode_full_texts(byte_bpe, zip(table["doc_id"], table["text"]))
    ids = {
        doc_id: np.array([*token_ids, 0], "<u4")
        for doc_id, token_ids in zip(table["doc_id"], encoded)
    }
    manifest = tokens.packed_pieces(spark, typical_dir)
    assert {dtype for _, dtype in manifest.dtypes} == {"bigint"}
    lengths = defaultdict(int)
    for piece in manifest.collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        lengths[piece.sequence_id] += piece.length
    assert (
        sum(lengths.values())
        == sum(map(len, ids.values()))
        > 0.99 * 1024 * len(lengths)
    )


def test_empty_input_returns_no_rows(corpus, word_bpe, byte_bpe):
    assert tokens.count_tokens(corpus([]), word_bpe).collect() == []
    assert tokens.pack_sequences(corpus([]), byte_bpe).collect() == []


def test_rejects_unsupported_tokenizer_type(corpus, word_bpe, byte_bpe):
    with pytest.raises(ValueError, match="word-level"):
        tokens.count_tokens(corpus([]), byte_bpe)
    with pytest.raises(ValueError, match="byte-level"):
        tokens.pack_sequences(corpus([]), word_bpe)
