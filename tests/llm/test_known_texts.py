"""Tests for benchmark contamination detection against a brute-force sliding-window reference."""

import math
import random
from collections import Counter
from functools import partial
from itertools import product
from operator import eq

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from doorstep.llm import known_texts
from tests.comparing import assert_rows_equal
from tests.llm.conftest import generate_text

STRIDE_BY_WINDOW_SIZE = {
    size: 4 if size < 24 else 8 if size < 48 else 16
    for size in known_texts.WINDOW_SIZES
}


def hash_words(words, short=3):
    """Return Spark's xxhash64 of each word, hashing short words together with the next word."""
    hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    for pos, (word, next_word) in enumerate(zip(words, words[1:])):
        if len(word) <= short:
            hashes[pos] = xxhash.xxh64_intdigest(next_word.encode(), hashes[pos])
    return np.array(hashes, ">u8")


def reference_simhash(hashes):
    bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def close_windows(item, rows, radius):
    """Yield candidate starts by comparing all document windows to an item's windows and anchors."""

    def max_window_size(run_length):
        return max(
            (
                size
                for size in STRIDE_BY_WINDOW_SIZE
                if size + STRIDE_BY_WINDOW_SIZE[size] <= run_length
            ),
            default=4,
        )

    n_shingles = len(item) - 4
    intact_words = math.ceil(4 * n_shingles / (n_shingles // 40 + 1) / 5) + 4
    size, anchor_size = max_window_size(len(item)), max_window_size(intact_words)
    tile_offsets = [
        i for i in range(len(item) - size + 1) if i % size < STRIDE_BY_WINDOW_SIZE[size]
    ]
    for size, offsets, max_distance in (size, tile_offsets, radius), (
        anchor_size,
        range(len(item) - anchor_size + 1),
        0,
    ):
        item_hashes = {
            i: reference_simhash(hash_words(item)[i : i + size]) for i in offsets
        }
        for doc_id, words in rows:
            hashes = hash_words(words)
            for start in range(
                0, len(words) - size + 1, STRIDE_BY_WINDOW_SIZE[size] if size > 4 else 1
            ):
                simhash = reference_simhash(hashes[start : start + size])
                matches = [
                    i
                    for i in offsets
                    if ((simhash ^ item_hashes[i]) % 2**64).bit_count() <= max_distance
                ]
                yield from ((doc_id, words, start - i) for i in matches)


def agreeing_places(item, rows):
    """Yield document offsets where most of an item's words match, without using fingerprints."""
    for doc_id, words in rows:
        for offset in range(1 - len(item), len(words)):
            if 2 * sum(map(eq, words[max(offset, 0) :], item[max(-offset, 0) :])) > len(
                item
            ):
                yield doc_id, words, offset


def reference_passages(rows, items, find_candidates):
    """Return the best passage near each candidate, if its weighted Jaccard similarity is >= 0.8."""

    def count_shingles(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    def total_weight(counts):
        return sum(
            count / (item_freq[shingle] or 1) for shingle, count in counts.items()
        )

    item_freq = Counter(
        shingle for _, text in items for shingle in count_shingles(text.split())
    )
    rows, matches = [(doc_id, text.split()) for doc_id, text in rows], set()
    for item_id, item in ((item_id, text.split()) for item_id, text in items):
        a, padding = count_shingles(item), math.ceil((len(item) - 4) / 4)
        for doc_id, words, offset in find_candidates(item, rows):
            low, high = max(offset - padding, 0), min(
                offset + len(item) + padding, len(words)
            )
            shared = {
                pos for pos in range(low, high - 4) if tuple(words[pos : pos + 5]) in a
            }
            starts = {pos for pos in shared if pos - 1 not in shared} | {max(offset, 0)}
            ends = {pos + 5 for pos in shared if pos + 1 not in shared}
            scored = []
            for start, end in sorted(
                product(starts, ends | {min(offset + len(item), len(words))})
            ):
                b = count_shingles(words[start:end])
                scored.append(
                    (
                        doc_id,
                        item_id,
                        start,
                        end,
                        round(total_weight(a & b) / total_weight(a | b), 9),
                    )
                )
            matches.add(max(scored, key=lambda row: row[4]))
    return [row for row in matches if row[4] >= 0.8]


def test_window_fingerprints_match_reference_simhash(corpus, monkeypatch):
    monkeypatch.setattr(known_texts, "SEGMENT_WORDS", 132)
    rng = random.Random(8)
    rows = [(n, generate_text(rng, n)) for n in (1, 4, 131, 132, 252, 253, 700)] + [
        (0, "la " * 599 + "la")
    ]
    hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    hashed_df = corpus(rows).select("doc_id", hashes.alias("hashes"))
    sizes = [4, 12, 124]
    assert_rows_equal(
        known_texts._window_fingerprints(hashed_df, sizes),
        [
            (
                doc_id,
                start,
                size,
                reference_simhash(hash_words(text.split()[start:][:size], short=0)),
            )
            for doc_id, text in rows
            for size in sizes
            for start in range(0, len(text.split()) - size + 1, 4)
        ],
    )


@pytest.mark.parametrize("radius, large", [(7, False), (3, True)])
def test_indexed_search_matches_brute_force(corpus, monkeypatch, radius, large):
    if large:
        monkeypatch.setattr(known_texts, "BROADCAST_PLACES", 0)
    rng = random.Random(9)
    items = [(n, generate_text(rng, n)) for n in (5, 7, 8, 14, 32, 61, 300)]
    rows, verbatim = [], set()
    for item_id, text in items:
        for offset in range(20):
            words = text.split()
            if offset < 16:
                verbatim.add((len(rows), item_id))
            else:
                words[rng.randrange(len(words))] = "changed"
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, offset)} {' '.join(words)} {generate_text(rng, offset % 2)}",
                )
            )
    words = dict(items)[61].split()
    for pos in range(len(words)):
        rows.append(
            (
                len(rows),
                " ".join(
                    [generate_text(rng, pos), *words[:pos], "new", *words[pos + 1 :]]
                ),
            )
        )
        rows.append((len(rows), " ".join(words[pos:])))
    benchmark = corpus(items).withColumnRenamed("doc_id", "item_id")
    expected = reference_passages(rows, items, partial(close_windows, radius=radius))
    assert set(reference_passages(rows, items, agreeing_places)) <= set(expected)
    assert verbatim < {row[:2] for row in expected}
    result = known_texts.find_benchmark_passages(
        corpus(rows),
        benchmark,
        radius,
        index_rows=100 if large else 1_000_000,
        forgiven_edits=0,
    )
    assert_rows_equal(result, expected)


def test_similarity_uses_actual_length_of_edited_copy(corpus):
    # The items and their edited copies are synthetic.
    long = [f"long{n}" for n in range(59)]
    short = [f"short{n}" for n in range(38)]
    copies = [
        (59, long[:30] + ["new"] * 3 + long[30:], 51 / 62),
        (59, long[:20] + ["new"] * 4 + long[20:], 51 / 63),
        (59, long[:30] + ["new"] * 5 + long[30:], 51 / 64),
        (59, long[:30] + long[33:], 48 / 59),
        (38, short[:-4], 30 / 34),
        (38, short[6:], 28 / 34),
        (38, short[7:], 27 / 34),
    ]
    padding = ["other"] * 21
    rows = [
        (n, " ".join(padding + copy + padding)) for n, (_, copy, _) in enumerate(copies)
    ]
    expected = [
        (n, item_id, 21, 21 + len(copy), round(similarity, 9))
        for n, (item_id, copy, similarity) in enumerate(copies)
        if similarity >= 0.8
    ]
    rows.append((100, " ".join(short * 2)))
    expected += [(100, 38, 0, 38, 1.0), (100, 38, 38, 76, 1.0)]
    items = corpus([(len(item), " ".join(item)) for item in (long, short)])
    benchmark = items.withColumnRenamed("doc_id", "item_id")
    result = known_texts.find_benchmark_passages(
        corpus(rows), benchmark, forgiven_edits=0
    )
    assert_rows_equal(result, expected)


def test_exact_anchors_find_copy_with_insertion_in_middle(corpus):
    item = [f"word{n}" for n in range(46)]
    copy = [*item[:23], "new", *item[23:]]
    rows = [(offset, " ".join(["other"] * offset + copy)) for offset in range(16)]
    benchmark = corpus([(1, " ".join(item))]).withColumnRenamed("doc_id", "item_id")
    assert_rows_equal(
        known_texts.find_benchmark_passages(corpus(rows), benchmark, radius=0),
        [(offset, 1, offset, offset + 47, round(38 / 47, 9)) for offset in range(16)],
    )


def test_matching_ignores_case_and_punctuation_but_not_word_order(corpus, odd_rows):
    item = "Which river flows through the old town of Ölbach, and why?"
    items = [(1, item), (1, item), (None, item.lower()), (2, None), (3, ""), (4, "one")]
    variant = item.upper().replace(" ", "!! ")
    rows = [
        *odd_rows,
        (900, variant),
        (900, variant),
        (901, " ".join(reversed(item.split()))),
    ]
    benchmark = corpus(items).withColumnRenamed("doc_id", "item_id")
    result = known_texts.find_benchmark_passages(
        corpus([*rows, (None, item)]), benchmark
    )
    assert_rows_equal(
        result.filter(F.col("similarity") == 1),
        [
            (doc_id, item_id, 0, 11, 1.0)
            for doc_id in (900, None)
            for item_id in (1, None)
        ]
        + [(doc_id, 4, 0, 1, 1.0) for doc_id, text in odd_rows if text == "one"],
    )


def test_tolerates_one_edit_in_items_of_at_least_16_words(corpus):
    items, rows, expected = [], [], []
    for length in 15, 16, 17, 31, 48:
        item = [
            f"w{length}x{n}" if n % 3 else f"{length}{chr(97 + n % 26)}"
            for n in range(length)
        ]
        items.append((length, " ".join(item)))
        for pos, offset in product(range(4, length - 4), range(4)):
            for edit in ["new"], [], ["new", item[pos]]:
                copy = [*item[:pos], *edit, *item[pos + 1 :]]
                expected += [(len(rows), length)] * (length >= 16)
                rows.append(
                    (len(rows), " ".join(["other"] * (offset + pos % 5 * 4) + copy))
                )
    edited_twice = items[3][1].replace("w31x10", "new").replace("w31x20", "new")
    benchmark = corpus(items).withColumnRenamed("doc_id", "item_id")
    result = known_texts.find_benchmark_passages(
        corpus([*rows, (-1, edited_twice)]), benchmark, radius=0
    )
    assert_rows_equal(result.select("doc_id", "item_id").distinct(), expected)


@pytest.mark.parametrize("index_rows", [1_000_000, 2])
def test_finds_short_items_and_unsegmented_cjk_text(corpus, index_rows):
    # The questions are synthetic.
    items = [(1, "Ölbach"), (2, "Who founded old Ölbach?"), (3, "old old"), (4, "谁")]
    question = "哪一条河流经过这座古老的小镇，为什么"
    items += [(5, question)] * (index_rows > 2)
    rows = [
        (1, "So WHO founded old Ölbach"),
        (2, "old old old"),
        (3, "Who founded old"),
    ]
    rows += [(4, f"请问{question}呢？谁abc"), (None, "ölbachs")]
    benchmark = corpus(items).withColumnRenamed("doc_id", "item_id")
    result = known_texts.find_benchmark_passages(
        corpus(rows), benchmark, index_rows=index_rows
    )
    expected = [(1, 1, 4, 5), (1, 2, 1, 5), (2, 3, 0, 2), (2, 3, 1, 3), (4, 4, 20, 21)]
    assert_rows_equal(
        result.drop("similarity"), expected + [(4, 5, 2, 19)] * (index_rows > 2)
    )


def test_recall_is_at_least_90_percent_with_one_word_replaced(
    spark, corpus, typical_dir
):
    benchmark = spark.read.parquet(f"{typical_dir}/benchmark.parquet")
    rng, rows = random.Random(3), []
    for item_id, text in benchmark.select("item_id", "text").collect():
        words = text.split()
        words[len(words) // 2] = "replaced"
        rows.append(
            (
                item_id,
                f"{generate_text(rng, rng.randrange(40))} {' '.join(words)} {generate_text(rng, 9)}",
            )
        )
    matches = known_texts.find_benchmark_passages(corpus(rows), benchmark).collect()
    assert all(row.doc_id == row.item_id for row in matches)
    assert len({row.doc_id for row in matches}) >= 0.9 * len(rows)


def test_benchmark_leaks_match_substring_search(spark, typical_dir):
    documents = pq.read_table(f"{typical_dir}/documents.parquet").to_pylist()
    items = pq.read_table(f"{typical_dir}/benchmark.parquet").to_pylist()
    assert_rows_equal(
        known_texts.benchmark_leaks(spark, typical_dir).select("doc_id", "item_id"),
        [
            (d["doc_id"], i["item_id"])
            for d in documents
            for i in items
            if i["text"] in d["text"]
        ],
    )


def test_empty_input_returns_no_rows(corpus):
    empty_df = corpus([])
    non_empty_df = corpus([(1, "one two three four five six seven eight")])
    for documents, items in ((empty_df, non_empty_df), (non_empty_df, empty_df)):
        benchmark = items.withColumnRenamed("doc_id", "item_id")
        assert known_texts.find_benchmark_passages(documents, benchmark).collect() == []
