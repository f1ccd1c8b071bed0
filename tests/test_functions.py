"""Tests for cleaning rules, similarity scores and string alignment."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doorstep import Rules
from doorstep.functions import cleaning, comparison
from tests import brute_force

TEXTS = st.text("ab1 é🏥\n\x00", max_size=140)


def evaluate(spark, expression, inputs):
    """Evaluate an expression over columns a and b and return the values in input order."""
    rows = [value if isinstance(value, tuple) else (value, None) for value in inputs]
    df = spark.createDataFrame(rows, "a string, b string")
    return [value for (value,) in df.select(expression).collect()]


def test_zip_zero_padding_and_zip5_extraction(spark):
    cases = {
        "501": ("00501", "00501"),
        "0002134": ("02134", "02134"),
        "99": ("99", ""),
        "00000": ("00000", "00000"),
        "021341234": ("21341234", ""),
        "02134-1234": ("02134-1234", "02134"),
        "2134-1234": ("2134-1234", ""),
        "2134.0": ("2134.0", ""),
        "MA02134": ("MA02134", ""),
        "é02134 _02135 02136": ("é02134 _02135 02136", "02136"),
        "𝒜02134": ("𝒜02134", ""),
        "５０１": ("５０１", ""),
        "９０２１０": ("９０２１０", "９０２１０"),
        "501\n": ("501\n", ""),
        "9" * 30: ("9" * 30, ""),
        None: ("", ""),
    }
    padded = cleaning.pad_zip("a")
    results = evaluate(
        spark,
        F.struct(padded, cleaning.extract_zip5(padded), cleaning.pad_zip(padded)),
        cases,
    )
    assert [tuple(row) for row in results] == [
        (zip_code, zip5, zip_code) for zip_code, zip5 in cases.values()
    ]


def test_site_and_directory_address_lines_are_concatenated_differently(spark):
    lines = [
        ("\x1c12  Oak\tSt", "Suite 4 "),
        (None, " İ ΟΔΟΣ"),
        (None, None),
        ("\u200ba", ""),
    ]
    expected_site = ["12  oak\tstsuite 4", "i\u0307 οδος", "", "\u200ba"]
    expected_directory = ["12 oak st suite 4", "i\u0307 οδος", "", "\u200ba"]
    assert (
        evaluate(spark, cleaning.clean_site_address("a", "b", Rules()), lines)
        == expected_site
    )
    assert (
        evaluate(spark, cleaning.clean_directory_address("a", "b"), lines)
        == expected_directory
    )


def test_glob_matches_whole_file_names_literally(spark):
    names = [
        "d_1.xlsx",
        "d_.xlsx",
        "d_\n.xlsx",
        "D_1.xlsx",
        "~d_1.xlsx",
        "d_1xxlsx",
        "dx1.xlsx",
    ]
    assert (
        evaluate(spark, cleaning.matches_glob("a", "d_*.xlsx"), names)
        == [True] * 3 + [False] * 4
    )


def test_barred_codes_are_case_sensitive_and_can_be_disabled(spark):
    codes = ["SH07", "SH01,SH09", "sh07", "", None]
    assert (
        evaluate(spark, cleaning.is_barred("a", Rules()), codes)
        == [True] * 2 + [False] * 3
    )
    assert (
        evaluate(spark, cleaning.is_barred("a", Rules(barred_codes=())), codes)
        == [False] * 5
    )


def test_tiers_use_unrounded_scores(spark):
    scores = ["100", "95", "94.99", "90", "85", "84.99", None]
    top, middle, low = Rules().tiers
    tiers = evaluate(
        spark, cleaning.score_to_tier(F.col("a").cast("double"), Rules()), scores
    )
    assert tiers == [top, top, middle, middle, low, None, None]
    assert list(Rules(cutoffs=(98, 80)).tiers) == [
        "Match_98_and_Above",
        "Match_80_to_97",
    ]


@pytest.mark.parametrize("cutoffs", [(), (85, 90), (90, 90), (101,), (0,), (92.5,)])
def test_invalid_cutoffs_are_rejected(cutoffs):
    with pytest.raises(ValueError, match="cutoffs"):
        Rules(cutoffs=cutoffs)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1, max_size=12))
def test_lcs_lengths_match_reference(pairs):
    left, right = (pa.array(texts) for texts in zip(*pairs))
    lengths = comparison.common_length.func(left, right).to_pylist()
    assert lengths == [
        round(brute_force.score(a, b) * len(a + b) / 200) for a, b in pairs
    ]


@given(TEXTS, TEXTS, st.sampled_from([1, 20]))
@settings(max_examples=300, deadline=None)
def test_automaton_alignment_matches_difflib(left, right, automaton_threshold):
    expected_lengths = [
        max(
            size
            for size in range(len(left) - start + 1)
            if left[start : start + size] in right
        )
        for start in range(len(left))
    ]
    assert comparison._match_lengths(left, right) == expected_lengths

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(comparison, "AUTOMATON_FROM_CHARACTERS", automaton_threshold)
        blocks = comparison._alignment_blocks(left, right)
    segments = [
        segment
        for x, y, common in blocks
        for segment in ((False, x, y), (True, common, common))
    ]
    assert [
        segment for segment in segments if segment[1] or segment[2]
    ] == brute_force.pieces(left, right)


def test_similarity_counts_code_points_without_truncation(spark):
    cases = {
        ("123 main st", "124 main st"): 2000 / 22,
        ("100 harbor avenue", "100 harbor avenue annex"): 85.0,
        ("🏥a", "🏥b"): 50.0,
        ("ab" * 1500 + "x", "ab" * 1500 + "y"): 200 * 3000 / 6002,
        ("", ""): 100.0,
        ("a", ""): 0.0,
        ("a", None): None,
    }
    assert evaluate(spark, comparison.similarity("a", "b"), cases) == list(
        cases.values()
    )
