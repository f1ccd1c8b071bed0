"""Tests for the graph jobs: connected components and link propagation."""

import random

import pytest

from doorstep.operators import graph
from doorstep.plans import entities
from tests.brute_force import components
from tests.comparing import assert_rows_equal
from tests.odd_tables import write_tables


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = random.Random(0).sample(range(-900, 0), 900)
    edges = [(i, i + 1) for i in range(1500)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(9999, leaf) for leaf in range(2000, 2500)]
    result_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        result_df, [(node, min(members)) for node, members in expected.items()]
    )


def test_link_propagation_assigns_nearest_link_on_long_chain(spark, tmp_path):
    last_id = 400
    data_dir = write_tables(
        tmp_path,
        sites=[(site_id,) for site_id in range(last_id + 2)],
        site_contacts=[
            (i, 1, "1", f"555{i + offset:07}")
            for i in range(last_id + 1)
            for offset in (0, 1)
        ],
        outreaches=[(1, *[None] * 4, 0, "b"), (2, *[None] * 4, last_id, "a")],
        site_directory=[(1, "directory_1.xlsx", "A"), (2, "directory_1.xlsx", "B")],
    )
    midpoint = last_id // 2
    expected = [
        (i, min(i, last_id - i), "B" if i < midpoint else "A", i == midpoint)
        for i in range(last_id + 1)
    ]
    assert_rows_equal(entities.link_propagation(spark, data_dir), expected)
