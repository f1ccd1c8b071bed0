"""Test that estimates and samples match the exact results within their error bounds."""

import math

import pytest

from doorstep.operators import similarity
from doorstep.plans import estimates
from tests.brute_force import score, get_match_tier
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables


def test_approx_match_never_misses_address_shared_by_many_sites(spark, tmp_path):
    # Synthetic addresses: the four extra characters each alter a different approximate-search signature.
    directory_address = "1234567890 qwz"
    data_dir = write_tables(
        tmp_path,
        sites=[(site_id, None, f"{directory_address} era") for site_id in range(50)],
        site_directory=[(1, "directory_1.xlsx", None, None, directory_address)],
    )
    expected = [(site_id, 1, directory_address, 87.5) for site_id in range(50)]
    assert_rows_equal(estimates.approx_best_match(spark, data_dir), expected)
