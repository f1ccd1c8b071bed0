"""Tests for the correctness and shuffle volume of the similarity join's large-input path."""

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from doorstep.operators import partitioning, similarity
from tests.comparing import assert_rows_equal
from tests.test_operators import (
    reference_matches,
    generate_similar_texts,
    make_input_dfs,
    reference_best_matches,
)


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(similarity, "SALT_FROM_PAIRS", 0)
    monkeypatch.setattr(similarity, "CENSUS_SHARE", 0.5)
    monkeypatch.setattr(partitioning, "TILE_ROWS", 4)


def test_signatures_per_address_do_not_grow_with_input_size():
    sizes = [
        Row(left=count, right=count, pairs=float(count) ** 2)
        for count in (10**5, 10**7)
    ]
    assert [similarity._choose_num_cuts(size, 85) for size in sizes] == [0, 0]


def test_tile_size_scales_with_input_to_keep_tile_count_constant(spark):
    small, large = [
        partitioning.balanced_tile_rows(spark, num_pairs)
        for num_pairs in (10**10, 10**12)
    ]
    assert large == pytest.approx(10 * small, rel=0.01)


@pytest.mark.parametrize("cutoff", [40, 85, 100])
def test_grouped_join_finds_all_pairs_without_downstream_scoring(
    spark, as_if_large, capsys, cutoff
):
    left, right = generate_similar_texts(cutoff)
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, left, right), cutoff)
    assert_rows_equal(pairs_df, reference_matches(left, right, cutoff))
    pairs_df.explain()
    assert "common_length(" not in capsys.readouterr().out


def test_grouped_self_join_returns_each_pair_once_per_block(spark, as_if_large):
    texts = sum(generate_similar_texts(4), [])
    df = make_input_dfs(spark, texts, [])[0].withColumn(
        "zip", F.explode(F.lit(["1", "2"]))
    )
    symmetric_pairs = reference_matches(texts, texts, 85)
    unique_pairs = [
        (a, b, match_score)
        for a, b, match_score in symmetric_pairs
        if (len(a), a) > (len(b), b)
    ]
    expected = [(zip_code, *pair) for zip_code in "12" for pair in unique_pairs]
    assert_rows_equal(similarity.similarity_self_join(df, 85, ["zip"]), expected)


def test_pairs_outside_top_k_are_pruned_within_each_task(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SALT_FROM_PAIRS", 0)
    left = [
        f"{number} north oak street"
        for number in random.Random(0).sample(range(999), 40)
    ]
    right = [f"{number} north oak street" for number in range(999)]
    all_matches = reference_matches(left, right, 85)
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, left, right), 85, best=3)
    actual = set(map(tuple, pairs_df.collect()))
    assert actual <= set(all_matches) and len(actual) < len(all_matches) / 2
    for address in left:
        address_matches = [pair for pair in all_matches if pair[0] == address]
        third_best_score = sorted(pair[2] for pair in address_matches)[-3]
        assert {
            pair for pair in address_matches if pair[2] >= third_best_score
        } <= actual


def test_large_index_search_keeps_only_best_match_candidates(
    spark, as_if_large, tmp_path
):
    left, right = generate_similar_texts(7)
    right = list(dict.fromkeys(right))
    left_df, right_df = make_input_dfs(spark, left, right)
    index = similarity.AddressIndex(
        spark, str(tmp_path), "address string, row_no int", 85
    )
    index.refresh(lambda: right_df, stamp="first")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(similarity, "BROADCAST_CHARACTERS", 0)
        assert index.search(left_df, best=1).count() < len(
            reference_matches(left, right, 85)
        )
        assert_rows_equal(
            index.best_matches(left_df), reference_best_matches(left, right, 85)
        )


def test_large_search_returns_unique_pairs_without_deduplication_shuffle(
    spark, as_if_large
):
    left, right = generate_similar_texts(8)
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, left, right), 85)
    assert_rows_equal(pairs_df, reference_matches(left, right, 85))
    assert pairs_df._jdf.queryExecution().optimizedPlan().nodeName() == "MapInArrow"


@pytest.mark.parametrize("broadcast", [0, 10**9])
def test_tally_aggregates_pairs_within_join_tasks(
    spark, monkeypatch, tmp_path, broadcast
):
    monkeypatch.setattr(similarity, "SALT_FROM_PAIRS", 0)
    monkeypatch.setattr(similarity, "BROADCAST_CHARACTERS", broadcast)
    left, right = [list(dict.fromkeys(side)) for side in generate_similar_texts(9)]
    left += [f"{number} north oak street" for number in range(100, 400)]
    right += [f"{number} north oak street" for number in range(350, 450)]
    rank_weight_by_text = {text: (-i // 2, i % 3 + 1) for i, text in enumerate(left)}
    index = similarity.AddressIndex(spark, str(tmp_path), "address string", 85)
    index.refresh(
        make_input_dfs(spark, [], right)[1].select("address").distinct, stamp="first"
    )
    if not broadcast:
        monkeypatch.delattr(similarity.AddressIndex, "search")

    matches_by_indexed_text = {}
    for text, indexed_text, match_score in reference_matches(left, right, 85):
        matches_by_indexed_text.setdefault(indexed_text, []).append(
            (-match_score, rank_weight_by_text[text][0], text)
        )
    expected = []
    for indexed_text, pairs in matches_by_indexed_text.items():
        negated_score, rank, text = min(pairs)
        expected.append(
            (
                indexed_text,
                text,
                rank,
                -negated_score,
                sum(rank_weight_by_text[pair[2]][1] for pair in pairs),
            )
        )
    queries = [
        (text, *rank_weight) for text, rank_weight in rank_weight_by_text.items()
    ]
    queries = spark.createDataFrame(queries, "address string, rank int, weight int")
    assert_rows_equal(index.tally(queries), expected)


def test_smaller_side_with_longer_addresses_does_not_inflate_signature_count(
    spark, as_if_large, monkeypatch
):
    right = [f"{number} north oak street" for number in range(100, 130)]
    left = [
        right[0],
        *[f"medical arts building, third floor {text}" for text in right[:25]],
    ]
    signature_counts = []
    original_grouped_pairs = similarity._grouped_pairs

    def grouped_pairs_spy(left_df, right_df, *args):
        signature_counts.append(left_df.count() + right_df.count())
        return original_grouped_pairs(left_df, right_df, *args)

    monkeypatch.setattr(similarity, "_grouped_pairs", grouped_pairs_spy)
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, left, right), 85)
    assert_rows_equal(pairs_df, reference_matches(left, right, 85))
    assert signature_counts[0] < 25 * len(left + right)


def test_address_sampling_does_not_shuffle(spark, as_if_large, monkeypatch):
    plans = []
    original_grouped_pairs = similarity._grouped_pairs

    def grouped_pairs_spy(left_df, right_df, samples, *args):
        plans.extend(
            sample._jdf.queryExecution().executedPlan().toString() for sample in samples
        )
        return original_grouped_pairs(left_df, right_df, samples, *args)

    monkeypatch.setattr(similarity, "_grouped_pairs", grouped_pairs_spy)
    texts = [f"{number} north oak street" for number in range(100, 120)]
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, texts, texts), 85)
    assert_rows_equal(pairs_df, reference_matches(texts, texts, 85))
    assert ["Exchange" in plan for plan in plans] == [False, False]
