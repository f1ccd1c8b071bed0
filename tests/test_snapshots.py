"""Tests for ingesting directory snapshot workbooks. The corrupt files are synthetic."""

import os
from functools import partial

import pytest

from doorstep import Rules
from doorstep.sources import schemas, snapshots
from tests.comparing import assert_rows_equal
from tests.odd_tables import SNAPSHOTS, build_tables, build_workbook
from tests.test_sources import build_site_workbook


@pytest.fixture
def directory_dir(tmp_path):
    """Write the dirty test tables' snapshots as workbooks, splitting the last into two volumes."""
    tables = build_tables()
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    site_headers = dict(
        enumerate(
            ["Key", "Site Name", "Address", "Address 2", "City", "State", "ZIP"], 1
        )
    )
    code_headers = {1: "Key", 2: "RDO", 3: "VPO", 4: "RMO", 5: "SMP", 25: "Code"}

    def build_sheet(table, file_name, headers, row_slice):
        rows = [row[2:] for row in sorted(tables[table]) if row[1] == file_name][
            row_slice
        ]
        cells = [
            {col_no: text or "" for col_no, text in zip(headers, row)} for row in rows
        ]
        return dict(enumerate([headers, *cells], 1))

    volumes = [(name, "", slice(None)) for name in SNAPSHOTS[:-1]]
    volumes += [
        (SNAPSHOTS[-1], "_vol002", slice(30, None)),
        (SNAPSHOTS[-1], "_vol001", slice(30)),
    ]
    for name, suffix, row_slice in volumes:
        sheets = {
            "Sites": build_sheet("site_directory", name, site_headers, row_slice),
            "Handling": build_sheet("handling_codes", name, code_headers, row_slice),
        }
        (landing_dir / name.replace(".xlsx", f"{suffix}.xlsx")).write_bytes(
            build_workbook(sheets)
        )
    (landing_dir / "directory_2022_vol1.xlsx").write_bytes(
        build_site_workbook(("1", "Half A Snapshot"))
    )
    (landing_dir / "directory_2022_vol2.xlsx").write_bytes(b"cut off")
    (landing_dir / "Directory_2026.xlsx").write_bytes(b"not named as a snapshot")
    return landing_dir


def read_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_ingest_writes_daily_run_input_tables(spark, directory_dir, tmp_path):
    tables = build_tables()
    data_dir = str(tmp_path / "tables")
    snapshots.snapshot_ingest(spark, str(directory_dir), data_dir)

    for table in ("site_directory", "handling_codes"):
        actual_df = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )
        columns = [
            field.split()[0] for field in schemas.TABLE_SCHEMAS[table].split(",")
        ]
        expected = [
            tuple(text or None for text in row[1:])
            for row in sorted(tables[table])
            if row[1] in SNAPSHOTS
        ]
        assert [
            row[1:] for row in sorted(actual_df.select(*columns).collect())
        ] == expected
    manifest = snapshots.snapshot_manifest(spark, data_dir)
    skipped = [
        ("directory_2022_vol1.xlsx", "ok"),
        ("directory_2022_vol2.xlsx", "unreadable"),
    ]
    assert_rows_equal(
        manifest.filter(~manifest.is_loaded).select("file_name", "status"), skipped
    )


def test_ingest_is_incremental_and_bad_input_leaves_tables_unchanged(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "drop"
    data_dir = tmp_path / "tables"
    landing_dir.mkdir()
    parsed_batches = []
    original_sheet_rows = snapshots.sheet_rows

    def spy_sheet_rows(files_df):
        parsed_batches.append(
            sorted(
                row.path.rpartition("/")[2] for row in files_df.select("path").collect()
            )
        )
        return original_sheet_rows(files_df)

    def write_and_ingest(name, content):
        (landing_dir / name).write_bytes(content)
        return snapshots.snapshot_ingest(spark, str(landing_dir), str(data_dir))

    monkeypatch.setattr(snapshots, "sheet_rows", spy_sheet_rows)
    with pytest.raises(schemas.MissingInput, match="no workbook is named"):
        write_and_ingest("notes.txt", b"none yet")
    write_and_ingest("directory_1.xlsx", build_site_workbook(("A", "1 Oak St")))
    files_before = read_files(data_dir)
    with pytest.raises(
        schemas.MissingInput, match="directory_2_vol1.xlsx is unreadable"
    ):
        write_and_ingest("directory_2_vol1.xlsx", b"")
    assert read_files(data_dir) == files_before

    write_and_ingest("directory_2_vol1.xlsx", build_site_workbook(("B", "2 Oak St")))
    sites_df = write_and_ingest(
        "directory_2_vol2.xlsx", build_site_workbook(("C", "3 Oak St"))
    ).orderBy("row_ord")
    expected = [
        ("directory_1.xlsx", "A"),
        ("directory_2.xlsx", "B"),
        ("directory_2.xlsx", "C"),
    ]
    assert sites_df.select("file_name", "site_key").collect() == expected
    write_and_ingest("notes.txt", b"nothing new")
    volumes = ["directory_2_vol1.xlsx", "directory_2_vol2.xlsx"]
    assert parsed_batches == [["directory_1.xlsx"], [], volumes[:1], volumes]


def make_landing_folder(folder, volumes):
    """Create a landing folder of reproducible workbooks (fixed mtimes), one site per volume."""
    folder.mkdir()
    for name, key in volumes.items():
        content = (
            build_site_workbook((key, "1 Oak St"), codes=[(key, "SH01")])
            if key
            else b"cut off"
        )
        (folder / f"directory_{name}.xlsx").write_bytes(content)
        os.utime(folder / f"directory_{name}.xlsx", (1.7e9 + ord(key or "\0"),) * 2)
    return str(folder)


def read_stored_keys(spark, data_dir, table):
    """Return (file_name, site_key) pairs in sheet order and a row_ord-to-site_key mapping."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    rows = df.orderBy("file_name", "row_ord").collect()
    return [(row.file_name, row.site_key) for row in rows], {
        r.row_ord: r.site_key for r in rows
    }


def test_ingest_syncs_added_changed_and_removed_files(spark, tmp_path):
    days = [
        ({"1_vol1": "A", "1_vol2": "B", "2_vol1": "C", "2_vol2": "D"}, "1A 1B 2C 2D"),
        ({"1_vol1": "A", "1_vol2": "B", "2_vol1": "C"}, "1A 1B 2C"),
        ({"1_vol1": "A", "1_vol2": None, "2_vol1": "C", "2_vol2": "E"}, "2C 2E"),
        ({"1_vol1": "A"}, "1A"),
    ]
    data_dir = str(tmp_path / "tables")
    key_by_row_ord = {}
    for day, (volumes, expected) in enumerate(days):
        snapshots.snapshot_ingest(
            spark, make_landing_folder(tmp_path / str(day), volumes), data_dir
        )
        for table in "handling_codes", "site_directory":
            rows, keys = read_stored_keys(spark, data_dir, table)
            assert rows == [
                (f"directory_{name}.xlsx", key) for name, key in expected.split()
            ]
        assert all(
            key_by_row_ord.setdefault(row_ord, key) == key
            for row_ord, key in keys.items()
        )

    manifest = snapshots.snapshot_manifest(spark, data_dir)
    withdrawn = [
        (f"directory_{n}.xlsx", "withdrawn", False, None) for n in list(days[0][0])[1:]
    ]
    actual_df = manifest.select("file_name", "status", "is_loaded", "site_rows")
    assert_rows_equal(actual_df, [("directory_1_vol1.xlsx", "ok", True, 1), *withdrawn])


def test_interrupted_load_is_rerun_even_if_source_is_reverted(
    spark, tmp_path, monkeypatch
):
    def fail_on_site_directory(session, folder):
        if "site_directory" in folder:
            raise RuntimeError("simulated crash")
        return original_replacing(session, folder)

    data_dir = str(tmp_path / "tables")
    original_replacing = snapshots.replacing
    complete_dir = make_landing_folder(
        tmp_path / "whole", {"1_vol1": "A", "1_vol2": "B"}
    )
    snapshots.snapshot_ingest(spark, complete_dir, data_dir)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(snapshots, "replacing", fail_on_site_directory)
        snapshots.snapshot_ingest(
            spark, make_landing_folder(tmp_path / "part", {"1_vol1": "A"}), data_dir
        )
    snapshots.snapshot_ingest(spark, complete_dir, data_dir)
    assert [
        key for _, key in read_stored_keys(spark, data_dir, "handling_codes")[0]
    ] == ["A", "B"]


def test_gaps_in_the_volume_numbers_are_reported(spark, tmp_path):
    names = [
        "0",
        "1_vol1",
        "1_vol001",
        "1_vol2",
        "2_vol002",
        "2_vol003",
        "2_vol900000000",
    ]
    landing_dir = make_landing_folder(tmp_path / "drop", dict.fromkeys(names, "A"))
    data_dir = f"{tmp_path}/tables"
    expected = [
        ("directory_0.xlsx", False, 1, 0, None, 0),
        ("directory_1.xlsx", False, 3, 0, None, 1),
        ("directory_2.xlsx", True, 3, 899_999_997, 1, 0),
    ]
    assert_rows_equal(
        snapshots.snapshot_volumes(spark, landing_dir).drop("bytes"), expected
    )

    expected_message = (
        "lacks 899999997 of its volumes, the first of them before directory_2_vol002"
    )
    with pytest.raises(schemas.MissingInput, match=expected_message):
        snapshots.snapshot_ingest(
            spark, landing_dir, data_dir, Rules(require_all_volumes=True)
        )
    assert not os.path.exists(data_dir)
    with pytest.warns(snapshots.VolumeGapWarning, match=expected_message):
        assert snapshots.snapshot_ingest(spark, landing_dir, data_dir).count() == len(
            names
        )
    gaps_df = snapshots.snapshot_manifest(spark, data_dir).filter("missing_before > 0")
    assert_rows_equal(
        gaps_df.select("volume", "missing_before"), [(2, 1), (900_000_000, 899_999_996)]
    )


def test_missing_last_volume_is_detected_from_row_counts(spark, tmp_path):
    volumes = {"1_vol1": "A", "1_vol2": "B", "2": None, "3_vol1": "A"}
    incomplete_dir = make_landing_folder(tmp_path / "short", volumes)
    data_dir = f"{tmp_path}/tables"
    load = partial(snapshots.load_snapshots, spark)
    strict_rules = Rules(require_all_volumes=True)
    expected_message = (
        "directory_3.xlsx has 1 Sites rows where directory_1.xlsx has 2, and 1 Handling"
    )
    with pytest.raises(schemas.MissingInput, match=expected_message):
        load(incomplete_dir, data_dir, strict_rules)
    assert not os.path.exists(data_dir)

    with pytest.warns(snapshots.IncompleteSnapshotWarning, match=expected_message):
        load(incomplete_dir, data_dir, Rules())
    with pytest.raises(schemas.MissingInput, match=expected_message):
        load(incomplete_dir, data_dir, strict_rules)
    load(incomplete_dir, data_dir, Rules(require_all_volumes=True, least_row_share=0.5))
    complete_dir = make_landing_folder(tmp_path / "whole", volumes | {"3_vol2": "B"})
    assert load(complete_dir, data_dir, strict_rules) == "directory_3.xlsx"
