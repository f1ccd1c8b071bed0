"""Tests for the worklist, its upstream site records and their audits."""

import csv
from datetime import date

import pytest
from pyspark.sql import functions as F

from doorstep import Rules
from doorstep.plans import definitions, sites, worklist
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.odd_tables import write_tables


@pytest.mark.parametrize(
    "job, sql",
    [
        (worklist.eligible_outreach, definitions.ELIGIBLE_OUTREACH),
        (worklist.eligibility_funnel, definitions.ELIGIBILITY_FUNNEL),
        (worklist.outreach_decoded, definitions.OUTREACH_DECODED),
        (worklist.worklist_extract, definitions.WORKLIST_EXTRACT),
        (worklist.worklist_prepare, definitions.WORKLIST_PREPARE),
        (sites.site_address_clean, definitions.SITE_ADDRESS_CLEAN),
        (sites.site_regions, definitions.SITE_REGIONS),
        (sites.shared_address_outreaches, definitions.SHARED_ADDRESS_OUTREACHES),
        (sites.chart_count_audit, definitions.CHART_COUNT_AUDIT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_run_date_and_open_statuses_are_configurable(spark, odd_dir):
    rules = Rules(run_date=date(2024, 1, 13), open_statuses=["scheduled "])
    sql = definitions.ELIGIBLE_OUTREACH.replace("2024-01-17", "2024-01-15").replace(
        "'UNSCHEDULED', 'PNP RELEASED', 'ESCALATED'", "'SCHEDULED'"
    )
    assert_matches_sql(worklist.eligible_outreach(spark, odd_dir, rules), odd_dir, sql)


def test_regions_and_owners_are_configurable(spark, tmp_path):
    states = ["ma ", "CA", "NY", None]
    data_dir = write_tables(
        tmp_path, sites=[(i, *[None] * 4, s) for i, s in enumerate(states)]
    )
    rules = Rules(
        sub_regions={"East": ["MA"], "West": ["ca"]},
        default_sub_region="Rest",
        owners={"East": "Team 1", "Rest": "Team 2"},
    )
    fallback = ("Rest", False, "Team 2")
    expected = [
        (0, "East", True, "Team 1"),
        (1, "West", True, ""),
        (2, *fallback),
        (3, *fallback),
    ]
    assert_rows_equal(sites.site_regions(spark, data_dir, rules), expected)


def test_scan_prunes_note_text_column(spark, odd_dir, capsys):
    worklist.eligible_pairs(spark, odd_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<outreach_id:bigint,note_type:string>" in plan
    assert "IsNull(linked_site_id)" in plan


def test_brief_worklist_is_projection_of_full_worklist(spark, odd_dir):
    pairs_df = worklist.eligible_pairs(spark, odd_dir).checkpoint()
    full_df = worklist.build_worklist_rows(spark, odd_dir, pairs_df, Rules())
    brief_df = worklist.build_worklist_rows(
        spark, odd_dir, pairs_df, Rules(), brief=True
    )
    assert tuple(brief_df.columns) == worklist.BRIEF_COLUMNS
    assert_rows_equal(brief_df, full_df.select(*worklist.BRIEF_COLUMNS).collect())


def test_csv_export_is_complete_and_sorted(spark, odd_dir, tmp_path):
    worklist.extract_csv_export(spark, odd_dir, str(tmp_path), Rules(min_days_left=0))
    exported_df = worklist.extract_csv_export(spark, odd_dir, str(tmp_path))
    assert_matches_sql(exported_df, odd_dir, definitions.WORKLIST_EXTRACT)

    sort_keys = []
    for part_path in sorted((tmp_path / "worklist_01152024").glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            sort_keys += [
                (r["project_type"].lower(), r["address"].lower())
                for r in csv.DictReader(csv_file)
            ]
    assert len(sort_keys) == exported_df.count() and sort_keys == sorted(sort_keys)


def test_failed_export_preserves_previous_output(spark, odd_dir, tmp_path, monkeypatch):
    exported_df = worklist.extract_csv_export(spark, odd_dir, str(tmp_path))
    failing_df = exported_df.withColumn(
        "team", F.raise_error(F.lit("simulated crash")).cast("string")
    )
    monkeypatch.setattr(worklist, "worklist_extract", lambda *_: failing_df)
    with pytest.raises(Exception, match="simulated crash"):
        worklist.extract_csv_export(spark, odd_dir, str(tmp_path))
    assert_matches_sql(exported_df, odd_dir, definitions.WORKLIST_EXTRACT)


def test_integrity_audit_quarantines_dangling_ids(spark, odd_dir, tmp_path):
    audit_df = sites.source_integrity_audit(spark, odd_dir, str(tmp_path))
    assert_matches_sql(audit_df, odd_dir, definitions.SOURCE_INTEGRITY_AUDIT)
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert len(quarantined_rows) == sum(row.dangling_keys for row in audit_df.collect())
    assert ("chart_imports.chart_id", -1, 1) in quarantined_rows


def test_audits_return_zero_counts_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    assert_rows_equal(
        worklist.eligibility_funnel(spark, data_dir),
        [(n, 0, 0, 0, 0) for n in range(1, 11)],
    )
    assert_rows_equal(
        sites.source_integrity_audit(spark, data_dir).drop("reference"), [(0,) * 5] * 10
    )
