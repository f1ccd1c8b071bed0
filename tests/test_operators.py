"""Tests for the similarity join, row numbering and hot-key salting."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doorstep.operators import partitioning, similarity
from tests.brute_force import group_by, meets_cutoff, score
from tests.comparing import assert_rows_equal


def generate_similar_texts(seed):
    """Generate two lists of texts of varied lengths, with many pairs scoring near any cutoff."""
    rng = random.Random(seed)
    sides = [], []
    for length in [*range(1, 45), 60, 90, 150, 175, 190, 205, 350, 420]:
        alphabet = rng.choice(
            ["ab ", "0123456789 abcdefghijklmnopqrstuvwxyz", "улица ţ🏥e1"]
        )
        base_chars = rng.choices(alphabet, k=length)
        for side in sides * 3:
            chars = list(base_chars)
            insert_probability = rng.choice([0, 0.5, 1])
            for _ in range(rng.randint(0, length // 4 + 1)):
                pos = rng.randrange(len(chars) + 1)
                chars[pos : pos + 1] = (
                    [rng.choice(alphabet), *chars[pos : pos + 1]]
                    if rng.random() < insert_probability
                    else []
                )
            side.append("".join(chars))
    return sides


def make_input_dfs(spark, left, right):
    return (
        spark.createDataFrame(
            [(text,) for text in [*left, None, ""]], "address string"
        ),
        spark.createDataFrame(
            list(enumerate([*right, None, ""])), "row_no int, address string"
        ),
    )


def reference_matches(left, right, cutoff):
    return [
        (a, b, score(a, b))
        for a in set(left)
        for b in set(right)
        if meets_cutoff(a, b, cutoff)
    ]


def reference_best_matches(left, right, cutoff):
    for pairs in group_by(
        reference_matches(left, right, cutoff), lambda pair: pair[0]
    ).values():
        a, b, match_score = min(
            pairs, key=lambda pair: (-pair[2], right.index(pair[1]))
        )
        yield a, b, match_score, right.index(b)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Force a few hundred texts through the code paths intended for many millions."""
    monkeypatch.setattr(similarity, "SALT_FROM_PAIRS", 0)
    monkeypatch.setattr(similarity, "CASCADE_FROM_PAIRS", 0)
    monkeypatch.setattr(similarity, "CENSUS_SHARE", 0.5)
    monkeypatch.setattr(similarity, "CHARACTERS_PER_TASK", 3_000)
    monkeypatch.setattr(partitioning, "TILE_ROWS", 4)


@pytest.mark.parametrize("cuts", similarity.CUTS)
@pytest.mark.parametrize("cutoff", [40, 70, 85, 93, 100])
def test_no_pair_is_missed_at_any_cutoff(spark, monkeypatch, cutoff, cuts):
    monkeypatch.setattr(similarity, "CUTS", [cuts])
    left, right = generate_similar_texts(cutoff)
    pairs_df = similarity.similar_pairs(*make_input_dfs(spark, left, right), cutoff)
    assert_rows_equal(pairs_df, reference_matches(left, right, cutoff))


@pytest.mark.parametrize("cuts", similarity.CUTS)
@pytest.mark.parametrize("cutoff", [60, 85, 90, 95, 99])
def test_pairs_within_edit_budget_always_share_a_signature(cutoff, cuts):
    lengths = [*range(1, 70), *range(150, 700, 13)]
    fixed_schemes, adaptive_schemes = [
        {
            length: {
                label: (dropped_symbols, n)
                for label, dropped_symbols, n in similarity._partition_schemes(
                    length, cutoff, cutoff, cuts, is_adaptive
                )
            }
            for length in lengths
        }
        for is_adaptive in (False, True)
    ]
    for a, b in itertools.product(lengths, repeat=2):
        min_lcs_length = math.ceil(cutoff * (a + b) / 200)
        shared_schemes = [
            (adaptive_schemes[a][label], fixed_schemes[b][label])
            for label in adaptive_schemes[a].keys() & fixed_schemes[b]
        ]
        min_edits_to_miss = sum(
            min(adaptive[1], fixed[1]) + 1 for adaptive, fixed in shared_schemes
        )
        has_empty_subsequence = any(
            len(adaptive[0]) == similarity.NUM_SYMBOLS
            and min(adaptive[1], fixed[1]) >= 0
            for adaptive, fixed in shared_schemes
        )
        assert (
            min_lcs_length > min(a, b)
            or has_empty_subsequence
            or min_edits_to_miss > a + b - 2 * min_lcs_length
        )


@pytest.mark.parametrize("thinned_side", [0, 1])
def test_best_matches_are_correct_when_either_side_is_smaller(spark, thinned_side):
    sides = list(generate_similar_texts(1))
    sides[thinned_side] = sides[thinned_side][::3]
    assert_rows_equal(
        similarity.best_matches(*make_input_dfs(spark, *sides), 85),
        reference_best_matches(*sides, 85),
    )


def test_salting_and_cascade_preserve_results(spark, as_if_huge):
    left, right = generate_similar_texts(2)
    assert_rows_equal(
        similarity.best_matches(*make_input_dfs(spark, left, right), 85),
        reference_best_matches(left, right, 85),
    )


def test_approximate_search_finds_all_close_matches(spark):
    left, right = generate_similar_texts(3)
    matches_df = similarity.best_matches(
        *make_input_dfs(spark, left, right), 85, sure_from=90
    )
    assert_rows_equal(
        matches_df.filter(F.col("match_score") >= 90),
        reference_best_matches(left, right, 90),
    )


@pytest.mark.parametrize("cuts", similarity.CUTS)
def test_self_join_returns_each_pair_once(spark, monkeypatch, cuts):
    monkeypatch.setattr(similarity, "CUTS", [cuts])
    texts = sum(generate_similar_texts(4), [])
    pairs_df = similarity.similarity_self_join(make_input_dfs(spark, texts, [])[0], 85)
    symmetric_pairs = reference_matches(texts, texts, 85)
    assert_rows_equal(
        pairs_df,
        [
            (a, b, match_score)
            for a, b, match_score in symmetric_pairs
            if (len(a), a) > (len(b), b)
        ],
    )


@pytest.mark.parametrize("broadcast", [0, 10**9])
def test_index_search_matches_reference(
    spark, as_if_huge, monkeypatch, tmp_path, broadcast
):
    monkeypatch.setattr(similarity, "BROADCAST_CHARACTERS", broadcast)
    left, right = generate_similar_texts(5)
    left_df, right_df = make_input_dfs(spark, left, right)
    index = similarity.AddressIndex(spark, str(tmp_path), "address string", 85)
    index.refresh(right_df.select("address").distinct, stamp="first")
    assert_rows_equal(index.search(left_df), reference_matches(left, right, 85))


def test_empty_join_side_returns_no_pairs(spark):
    assert similarity.best_matches(
        *make_input_dfs(spark, ["12 oak st"], []), 85
    ).isEmpty()


def test_search_uses_equi_join_and_scores_once(spark, capsys):
    similarity.similar_pairs(
        *make_input_dfs(spark, ["12 oak st"], ["12 oak str"]), 85
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [signature" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan
    assert plan.count("common_length(") == 1 and plan.count("strands(") == 2


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value int")
    numbered_df = partitioning.number_rows(df, [F.desc("value")], "place")
    assert_rows_equal(numbered_df, zip(sorted(values, reverse=True), range(1, 501)))
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("origin", [-50_000, 2**62 + 1])
@pytest.mark.parametrize("wanted", [0, 1, 777, 19_999, 30_000])
def test_number_first_rows_avoids_full_sort(spark, monkeypatch, origin, wanted):
    sorted_row_counts = []
    original_number_rows = partitioning.number_rows

    def number_rows_spy(df, *args):
        sorted_row_counts.append(df.count())
        return original_number_rows(df, *args)

    monkeypatch.setattr(partitioning, "number_rows", number_rows_spy)
    df = spark.range(20_000).select(
        (origin + 99 * (F.col("id") * 7 % 20_000)).alias("key")
    )
    first_rows_df = partitioning.number_first_rows(df, "key", "place", wanted)
    expected = [(origin + 99 * i, i + 1) for i in range(min(wanted, 20_000))]
    assert_rows_equal(first_rows_df, expected, may_be_empty=True)
    assert sorted_row_counts[0] <= wanted + 3 * 20_000 / partitioning.NUM_QUANTILES + 20


def test_number_first_rows_handles_empty_input(spark):
    assert partitioning.number_first_rows(spark.range(0), "id", "place", 5).isEmpty()


def test_large_group_is_numbered_across_partitions(spark):
    df = spark.range(300).withColumn("team", F.greatest("id", F.lit(297)))
    numbered_df = partitioning.number_rows_within_groups(df, "team", ["id"], "place")
    assert_rows_equal(
        numbered_df,
        [(i, 297, i + 1) for i in range(298)] + [(298, 298, 1), (299, 299, 1)],
    )


def test_each_hot_key_pair_is_joined_in_exactly_one_small_tile(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TILE_ROWS", 10)
    left_keys = ["hot"] * 60 + ["tall"] * 40 + ["cold", "left only", None]
    right_keys = ["hot"] * 45 + ["tall", "cold", "cold", None]
    left_df, right_df = partitioning.split_hot_keys(
        spark.createDataFrame(list(enumerate(left_keys)), "a int, key string"),
        spark.createDataFrame(list(enumerate(right_keys)), "b int, key string"),
        "key",
    )
    joined_rows = left_df.join(right_df, ["key", "tile"]).collect()
    expected = [
        (a, b)
        for a, x in enumerate(left_keys)
        for b, y in enumerate(right_keys)
        if x and x == y
    ]
    assert sorted((row.a, row.b) for row in joined_rows) == expected
    assert (
        max(Counter((row.key, row.tile) for row in joined_rows).values()) < 60 * 45 / 8
    )
