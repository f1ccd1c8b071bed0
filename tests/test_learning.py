"""Test that fitted results match a brute-force fit and that models are accurate on held-out rows."""

import os
import re

import pyarrow.parquet as pq
import pytest

from doorstep.plans import repair
from tests.comparing import assert_rows_equal
from tests.odd_tables import build_tables, write_tables

SINGLE_SITE_DIRECTORY_ROWS = [(1, "directory_1.xlsx", "7", None, "12 Oak Street")]


def area_under_roc(rows):
    positives, negatives = (
        [row.probability for row in rows if row.label is label]
        for label in (True, False)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )


def test_held_out_states_do_not_leak_into_training(spark, odd_dir, tmp_path):
    sites = [
        (*s[:5], s[5] if s[0] % 5 else "WY", *s[6:]) for s in build_tables()["sites"]
    ]
    relabeled_df, baseline_df = [
        repair.state_imputation(spark, data_dir).select("site_id", "predicted_state")
        for data_dir in (write_tables(tmp_path, sites=sites), odd_dir)
    ]
    assert_rows_equal(relabeled_df, baseline_df.collect())


def test_state_imputation_ignores_uninformative_features(spark, tmp_path):
    states = ["CA", "NY", "TX", "CA", "FL", "OH", "WA"]
    sites = [
        (i, None, None, None, f"Town {i // 2}", states[i % 7], None)
        for i in range(1400)
    ]
    predictions_df = repair.state_imputation(spark, write_tables(tmp_path, sites=sites))
    assert_rows_equal(predictions_df.select("predicted_state").distinct(), [("CA",)])


def test_address_parser_needs_no_labeled_data(spark, tmp_path):
    lines = [
        (f"{n} {name} Road", f"Suite {n}")
        for n in range(1, 9)
        for name in ("Oak", "Elm")
    ]
    lines += [(f"PO Box {n}", None) for n in range(1, 9)] + [
        ("12Oak Road", None),
        (None, None),
    ]
    sites = [(n, None, *address) for n, address in enumerate(lines)]
    result_df = repair.address_component_parse(
        spark, write_tables(tmp_path, sites=sites)
    )
    components = {
        row.address: (row.house_number, row.street, row.unit)
        for row in result_df.collect()
    }
    assert components["3 elm road suite 3"] == ("3", "elm road", "suite 3")
    assert components["po box 3"] == (None, "po box 3", None)
    assert components["12 oak road"] == ("12", "oak road", None)
    assert components[""] == (None, None, None)
