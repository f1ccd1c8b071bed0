"""Tests that best matches on large inputs are exact and shuffle replication stays bounded."""

import random

import pytest
from pyspark.sql import functions as F

from doorstep.operators import partitioning, similarity
from doorstep.plans import estimates
from tests.comparing import assert_rows_equal
from tests.test_operators import (
    reference_matches,
    generate_similar_texts,
    make_input_dfs,
    reference_best_matches,
)

# A signature join would emit about 20 rows per address, plus more for each stricter cutoff.
MAX_COPIES = 6

MATCH_COLUMNS = ["address", "matched_address", "match_score"]


@pytest.fixture
def copies(monkeypatch):
    """Force the large-input code path and record each search's shuffled rows per address."""
    monkeypatch.setattr(similarity, "SALT_FROM_PAIRS", 0)
    monkeypatch.setattr(similarity, "CASCADE_FROM_PAIRS", 0)
    replication_factors = []
    original_split_hot_keys = similarity.split_hot_keys

    def spy_split_hot_keys(*args, **kwargs):
        join_dfs = original_split_hot_keys(*args, **kwargs)
        counts = [
            df.agg(F.count("*"), F.count_distinct("address")).first() for df in join_dfs
        ]
        row_count, address_count = map(sum, zip(*counts))
        replication_factors.append(row_count / max(address_count, 1))
        return join_dfs

    monkeypatch.setattr(similarity, "split_hot_keys", spy_split_hot_keys)
    return replication_factors


def reference_best_matches_with_ties(left, right, cutoff):
    best_scores = {
        text: score for text, _, score, _ in reference_best_matches(left, right, cutoff)
    }
    return [
        pair
        for pair in reference_matches(left, right, cutoff)
        if pair[2] == best_scores[pair[0]]
    ]


@pytest.mark.parametrize("cutoff, step", [(1, 12), (40, 5), (85, 1), (95, 1), (100, 1)])
def test_tiled_join_returns_each_best_pair_once(
    spark, copies, monkeypatch, cutoff, step
):
    monkeypatch.setattr(similarity, "CENSUS_SHARE", 0.5)
    monkeypatch.setattr(partitioning, "TILE_ROWS", 4)
    left, right = [side[::step] for side in generate_similar_texts(cutoff)]
    left += [f"po box {number}" for number in range(0, 600, 7)]
    right += [f"po box {number}" for number in range(0, 600, 3)]
    pairs_df = similarity.closest_pairs(*make_input_dfs(spark, left, right), cutoff)
    assert_rows_equal(
        pairs_df.select(MATCH_COLUMNS),
        reference_best_matches_with_ties(left, right, cutoff),
    )
    assert len(copies) == 1


def test_tiled_join_respects_blocking_keys(spark, copies):
    left, right = generate_similar_texts(6)
    blocks = {"1": right[::2], "2": right[1::2], "3": [], None: right}
    left_rows = [(zip_code, text) for zip_code in blocks for text in left]
    right_rows = [
        (zip_code, text) for zip_code, texts in blocks.items() for text in texts
    ]
    input_dfs = [
        spark.createDataFrame(rows, "zip string, address string")
        for rows in (left_rows, right_rows)
    ]
    expected = [
        (code, *pair)
        for code in "12"
        for pair in reference_best_matches_with_ties(left, blocks[code], 85)
    ]
    assert_rows_equal(
        similarity.closest_pairs(*input_dfs, 85, ["zip"]).select("zip", *MATCH_COLUMNS),
        expected,
    )


def test_replication_factor_does_not_grow_with_input_size(spark, copies, monkeypatch):
    monkeypatch.setattr(similarity, "CENSUS_SHARE", 1.0)
    monkeypatch.setattr(partitioning, "TILE_ROWS", 4)
    for size in (160, 1_600):
        numbers = random.Random(size).sample(range(10_000, 100_000), 2 * size)
        addresses = [f"{number} north oak street" for number in numbers]
        similarity.best_matches(
            *make_input_dfs(spark, addresses[:size], addresses[size:]), 85
        )
    assert len(copies) == 2 and copies[1] <= copies[0]


@pytest.mark.parametrize(
    "job",
    [
        estimates.review_sample,
        estimates.approx_score_quantiles,
    ],
)
def test_tiled_estimate_matches_untiled_with_bounded_replication(
    spark, odd_dir, copies, monkeypatch, job
):
    tiled_rows = job(spark, odd_dir).collect()
    assert max(copies) <= MAX_COPIES
    monkeypatch.undo()
    assert_rows_equal(job(spark, odd_dir), tiled_rows)
