"""Tests for workbook, database and saved query sources. The corrupt files are synthetic."""

import io
import os
import re
import tracemalloc
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from doorstep.plans.report import reconcile_from_workbooks
from doorstep.sources import workbooks
from tests.comparing import assert_rows_equal
from tests.odd_tables import build_workbook

HEADERS = {1: "Key", 2: "Address", 3: "ZIP"}
CODE_HEADERS = {1: "Key", 2: "RDO ", 25: "Code"}

NORTH_SHEETS = {
    "Notes": {2: {28: "a & <b>"}},
    "Handling": {
        1: CODE_HEADERS,
        2: {1: "k1", 25: "SH07"},
        3: {1: " K1", 2: "x"},
        4: {1: 2, 25: "SH01,SH09"},
        5: {1: 3, 25: " sh07"},
        6: {25: "SH07"},
    },
    "Sites": {
        1: {
            1: "Site-ID (key)?",
            2: "Zip",
            3: "Address2",
            4: " Address\t",
            5: "ZIP",
            7: "Address 2",
            8: "Address",
        },
        2: {
            1: "k1 ",
            2: 1,
            3: "no",
            4: "12  OAK\r\nSt",
            5: 2134,
            7: "Suite 4",
            8: "no",
        },
        3: {1: 2, 4: "5 Barred Rd"},
        4: {1: ""},
        7: {1: 3, 5: " 501 ", 6: " "},
        8: {4: "No Key Ln"},
    },
}
SOUTH_SHEETS = {
    "Sites": {
        1: {1: "Site's Key", 2: "Address", 3: "Zip", 4: "Address2"},
        2: {1: 2, 2: "9 Elm", 4: "Rear"},
    },
    "Handling": {1: CODE_HEADERS},
}

FILES = {
    "office_north 100%.xlsx": (build_workbook(NORTH_SHEETS), "ok"),
    "office_south.xlsx": (build_workbook(SOUTH_SHEETS, shared=False), "ok"),
    "~$office_south.xlsx": (b"lock", "ignored"),
    "Office_1.xlsx": (build_workbook(SOUTH_SHEETS), "ignored"),
    "_notes.txt": (b"hidden", "ignored"),
    "office_cut.xlsx": (build_workbook(SOUTH_SHEETS)[:600], "unreadable"),
    "office_empty.xlsx": (b"", "unreadable"),
    "office_torn.xlsx": (
        build_workbook(SOUTH_SHEETS).replace(b"sheet1.xml", b"sheet9.xml"),
        "unreadable",
    ),
    "office_a.xlsx": (build_workbook({"sites": {1: HEADERS}}), "no_sites_sheet"),
    "office_b.xlsx": (build_workbook({"Sites": {}}), "no_address_column"),
    "office_c.xlsx": (
        build_workbook({"Sites": {1: {**HEADERS, 3: "zip"}}}),
        "no_zip_column",
    ),
    "office_d.xlsx": (build_workbook({"Sites": {1: HEADERS}}), "no_handling_sheet"),
    "office_e.xlsx": (
        build_workbook({"Sites": {1: HEADERS}, "Handling": {1: {25: ""}}}),
        "no_code_column",
    ),
}
REJECTED_FILES = [
    (name, status) for name, (_, status) in FILES.items() if status != "ok"
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("workbooks")
    for name, (content, _) in FILES.items():
        (path / name).write_bytes(content)
    return str(path)


def build_site_workbook(*rows, codes=()):
    """Build a valid workbook from (key, address, ZIP) site rows and (key, code) handling rows."""
    sites = {row_no: dict(enumerate(row, 1)) for row_no, row in enumerate(rows, 2)}
    handling = {
        row_no: {1: key, 25: code} for row_no, (key, code) in enumerate(codes, 2)
    }
    return build_workbook(
        {"Sites": {1: HEADERS, **sites}, "Handling": {1: CODE_HEADERS, **handling}}
    )


@pytest.fixture(params=["attached", "joined"])
def shared_strings(request, monkeypatch):
    """Parametrize a test over both strategies for resolving shared strings."""
    if request.param == "joined":
        monkeypatch.setattr(workbooks, "ATTACHED_STRINGS_BYTES", 0)


def test_cell_values_round_trip(spark, folder, shared_strings):
    normalized_headers = {
        "Site-ID (key)?": "site_id_key",
        " Address\t": "address",
        "Address 2": "address_2",
        "RDO ": "rdo",
        "Site's Key": "sites_key",
    }
    expected = []
    for name, sheets in ("office_north 100%.xlsx", NORTH_SHEETS), (
        "office_south.xlsx",
        SOUTH_SHEETS,
    ):
        for sheet, rows in sheets.items():
            headers = {
                col_no: normalized_headers.get(text, text.lower())
                for col_no, text in rows.get(1, {}).items()
            }
            expected += [
                (name, sheet, row_no, col_no, headers.get(col_no), str(value))
                for row_no, cells in rows.items()
                for col_no, value in cells.items()
                if row_no > 1 and value != ""
            ]
    assert_rows_equal(workbooks.workbook_cells(spark, folder), expected)


def test_validation_reports_first_error_per_file(
    spark, folder, tmp_path, shared_strings
):
    valid_files = [
        ("office_north 100%.xlsx", "ok", 4, 5),
        ("office_south.xlsx", "ok", 1, 0),
    ]
    validation_df = workbooks.workbook_validation(spark, folder, str(tmp_path))
    assert_rows_equal(
        validation_df, valid_files + [(*file, None, None) for file in REJECTED_FILES]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_files")), REJECTED_FILES
    )


def test_resolves_columns_by_header_and_joins_codes_per_file(spark, folder, tmp_path):
    expected = [
        ("office_north 100%.xlsx", 2, "K1", "12 oak st suite 4", "02134", ""),
        ("office_north 100%.xlsx", 7, "3", "", "00501", " sh07"),
        ("office_north 100%.xlsx", 8, None, "no key ln", "", ""),
        ("office_south.xlsx", 2, "2", "9 elm rear", "", ""),
    ]
    assert_rows_equal(
        workbooks.workbook_directory(spark, folder, str(tmp_path)), expected
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejected_files")), REJECTED_FILES
    )


def edit_workbook_xml(content, transform):
    """Return the workbook with `transform` applied to its worksheet and shared strings XML."""
    result = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        result, "w"
    ) as target:
        for part in source.namelist():
            xml = source.read(part).decode()
            target.writestr(
                part, transform(xml) if re.search("worksheets|Strings", part) else xml
            )
    return result.getvalue()


def test_large_sheet_is_parsed_across_partitions(
    spark, tmp_path, monkeypatch, shared_strings
):
    monkeypatch.setattr(workbooks, "CHUNK_CHARACTERS", 700)
    rows = [(f"k{n}", f"{n} <row> é", n) for n in range(60)]
    transforms = {
        "plain": lambda xml: xml,
        "unnumbered": lambda xml: re.sub('<row r="[0-9]*[1-9]">', "<row>", xml),
        "prefixed": lambda xml: re.sub("<(/?)", r"<\1x:", xml).replace(
            "xmlns=", "xmlns:x="
        ),
        "wide": lambda xml: xml.encode("utf-16"),
        "torn": lambda xml: xml.replace('<row r="40">', '<row r="40"><'),
        "unfinished": lambda xml: xml.removesuffix("</worksheet>"),
        "dangling": lambda xml: xml.replace('t="s"><v>70<', 't="s"><v>7000<'),
    }
    for name, transform in transforms.items():
        (tmp_path / f"office_{name}.xlsx").write_bytes(
            edit_workbook_xml(build_site_workbook(*rows), transform)
        )
    expected = [
        (f"office_{name}.xlsx", row_no, col_no, str(value))
        for name in list(transforms)[:4]
        for row_no, row in enumerate(rows, 2)
        for col_no, value in enumerate(row, 1)
    ]
    assert_rows_equal(
        workbooks.workbook_cells(spark, str(tmp_path)).drop("sheet", "header"), expected
    )
    file_df = spark.read.format("binaryFile").load(f"{tmp_path}/office_plain.xlsx")
    assert (
        workbooks.sheet_rows(file_df).select(F.spark_partition_id()).distinct().count()
        == 3
    )


def test_large_shared_strings_table_is_not_fully_loaded_into_memory(monkeypatch):
    monkeypatch.setattr(workbooks, "CHUNK_CHARACTERS", 20_000)
    content = build_site_workbook(
        *[(f"k{n}", f"{n} Long Road, " * 100) for n in range(3_000)]
    )
    strings_bytes = (
        zipfile.ZipFile(io.BytesIO(content)).getinfo("xl/sharedStrings.xml").file_size
    )
    assert strings_bytes > workbooks.ATTACHED_STRINGS_BYTES

    tracemalloc.start()
    chunks = (
        {"sheet": None, "strings_xml": None} | c
        for c in workbooks._iter_workbook_chunks(content)
    )
    string_count = sum(
        "text" in row for chunk in chunks for row in workbooks._parse_chunk_rows(chunk)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert string_count == 6_000 + len(HEADERS) + len(CODE_HEADERS)
    assert peak_bytes < strings_bytes / 2
