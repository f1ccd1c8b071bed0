"""Test that adaptive query execution splits skewed joins under cluster-like settings."""

from datetime import date

import pytest

from doorstep.plans import directory, matching, sites, worklist
from tests.odd_tables import write_table

ROWS, FILES = 3_000, 6

# Simulate a cluster with far more rows: neither join side can be broadcast, every stage has several
# tasks, and the hot key's partition exceeds the skew threshold.
LARGE_SCALE_SPARK_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write multi-file tables skewed on a single address, site and directory key."""
    ids = range(ROWS)
    tables = {
        "sites": [(i, None, "1 Records Way") for i in ids],
        "outreaches": [(i, "Unscheduled", None, None, None, i, None, 1) for i in ids],
        "projects": [(1, 1, 1, date(2024, 6, 1))],
        "code_list": [
            ("ProjectType", 1, "A"),
            ("AuditType", 1, "ACA"),
            ("RetrievalMethod", 1, "B"),
        ],
        "project_sites": [(1, 7, i) for i in ids],
        "site_contacts": [(7, 1, "1", f"555-010-{i:04}") for i in ids],
        "charts": [(i, 1, 7) for i in ids],
        "chart_imports": [(i,) for i in ids],
        "outreach_notes": [(i, i, "200") for i in ids],
        "site_directory": [
            (i, "directory_1.xlsx", "7", None, "1 Records Way") for i in ids
        ],
        "handling_codes": [(i, "directory_1.xlsx", "7") for i in ids],
    }
    data_dir = tmp_path_factory.mktemp("hot")
    for table_name, rows in tables.items():
        for part in range(FILES):
            write_table(
                data_dir / f"{table_name}.parquet" / f"{part}.parquet",
                table_name,
                rows[part::FILES],
            )
    return str(data_dir)


@pytest.fixture
def adaptive_spark(spark):
    original_conf = {name: spark.conf.get(name) for name in LARGE_SCALE_SPARK_CONF}
    for name, value in LARGE_SCALE_SPARK_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    "job, hot_key",
    [
        (directory.directory_prepare, "site_key"),
        (worklist.eligible_outreach, "site_id"),
        (worklist.eligibility_funnel, "site_id"),
        (worklist.worklist_extract, "site_id"),
        (sites.chart_count_audit, "site_id"),
        (sites.shared_address_outreaches, "address"),
        (matching.site_best_match, "address"),
    ],
)
def test_aqe_splits_skewed_join_on_hot_key(
    adaptive_spark, hot_dir, capsys, job, hot_key
):
    result_df = job(adaptive_spark, hot_dir)
    assert result_df.collect()
    result_df.explain()
    skew_joins = [
        line for line in capsys.readouterr().out.splitlines() if "(skew=true)" in line
    ]
    assert any(f"{hot_key}#" in join for join in skew_joins)
