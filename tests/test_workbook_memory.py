"""Tests that peak memory when writing a workbook stays close to the output file size."""

import io
import tracemalloc
import zipfile

import pyarrow as pa

from doorstep.plans import follow_up


def test_sheet_xml_is_not_fully_buffered_in_memory():
    table = pa.table(
        {name: [f"{row} oak st" for row in range(10_000)] for name in "abcdefgh"}
    )
    tracemalloc.start()
    try:
        content = follow_up._serialize_workbook({"Matches": table})
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    xml = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml")
    assert xml.count(b"<row>") == 10_001 and xml.count(b">9999 oak st<") == 8
    assert peak_bytes < len(xml) / 2
