"""Tests for the daily report, its legacy format, the backfill and the CLI."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from doorstep import __main__ as command_line
from doorstep.plans import follow_up, report
from doorstep.sources import storage
from doorstep.sources.schemas import MissingInput
from doorstep.sources.workbooks import workbook_cells
from tests.brute_force import score
from tests.odd_tables import write_table, write_tables


def read_part_file_column(output_dir, column_name):
    """Read a column's values in stored order from a directory's part files, sorted by file name."""
    part_files = sorted(output_dir.glob("part-*"))
    return [
        value
        for path in part_files
        for value in pq.ParquetFile(path).read()[column_name].to_pylist()
    ]


def get_last_run_path(spark, output_dir):
    return Path(storage.get_last_published_run(spark, str(output_dir))["path"])


def test_empty_worklist_produces_empty_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, site_directory=[(1, "directory_1.xlsx", "7", None, "1 A St")]
    )
    report_df = report.reconcile_report(spark, data_dir)
    assert report_df.columns == list(report.REPORT_COLUMNS) and report_df.isEmpty()
    assert follow_up.tier_summary(spark, data_dir).isEmpty()


def test_missing_tables_and_columns_fail_before_writing_output(spark, tmp_path):
    write_table(tmp_path / "projects.parquet", "projects", [])
    pq.write_table(pa.table({"chart_id": [1]}), tmp_path / "chart_imports.parquet")
    with pytest.raises(
        MissingInput, match="charts can't be read.*chart_imports lacks imported_at"
    ):
        report.reconcile_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_reports_invalid_input(spark, tmp_path, capsys):
    for extra_args, expected_error in ([], "table sites can't be read"), (
        ["--cutoffs", "5", "9"],
        "falling",
    ):
        with pytest.raises(SystemExit) as exc_info:
            command_line.main(
                ["reconcile_report", f"--data-dir={tmp_path}", *extra_args]
            )
        assert exc_info.value.code and expected_error in capsys.readouterr().err
