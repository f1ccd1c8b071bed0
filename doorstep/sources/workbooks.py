"""Read, validate and clean the site lists that offices submit as Excel workbooks.

A workbook is a non-splittable zip archive, so a single task decompresses it and splits its sheets
into XML chunks. The chunks are parsed into rows in parallel, and all later steps use DataFrames.
Cell values remain strings, because numeric types would lose the formatting of ZIP codes and keys.

Most cells are references into the workbook's shared strings table. A small table is attached to
the chunks. A large one is also chunked, then parsed into a DataFrame and joined to the cells, so
no task has to hold all of it in memory.
"""

import codecs
import contextlib
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.functions.cleaning import (
    clean_key,
    clean_directory_address,
    is_barred,
    matches_glob,
    pad_zip,
    strip_space,
)
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources.storage import ensure_checkpoint_dir, list_files, new_output_dir

# The site key is in column A of both sheets, and the handling code is in column Y.
KEY_COLUMN = 1
CODE_COLUMN = 25

# Accepted headers for each field, in order of preference. Only address1 and zip are required.
SITE_HEADERS = {
    "site_name": ("Site Name", "Site's Name"),
    "address1": ("Address",),
    "address2": ("Address 2", "Address2"),
    "city": ("City",),
    "state": ("State",),
    "zip": ("ZIP", "Zip"),
}
OWNER_HEADERS = {"rdo": ("RDO",), "vpo": ("VPO",), "rmo": ("RMO",), "smp": ("SMP",)}

# Sort key for deduplication: the row with the highest value is kept for each site.
RECENCY_COLUMNS = ("modified_at", "file_name", "row_no")

# Approximate size of each XML chunk, in characters.
CHUNK_CHARACTERS = 1_000_000

# Shared strings are attached to the chunks that reference them if their XML is at most this size.
ATTACHED_STRINGS_BYTES = 2_000_000

# Each chunk starts with its part's XML preamble. `before` is the preceding row number or, if `sheet`
# is null, the count of preceding shared strings. `is_last` marks the final chunk of a part.
# `strings_xml` holds the shared strings listed in `string_ids`, or null if they aren't attached.
CHUNK_SCHEMA = pa.schema(
    dict.fromkeys(("file_name", "sheet", "xml", "strings_xml"), pa.string())
    | {"before": pa.int32(), "is_last": pa.bool_(), "string_ids": pa.list_(pa.int32())}
)

# Each record is either a sheet row or a shared string. For sheet rows, `references` maps the column
# numbers of unresolved cells to shared string IDs.
PARSED_ROW_SCHEMA = pa.schema(
    dict.fromkeys(("file_name", "sheet", "text"), pa.string())
    | dict.fromkeys(("row_no", "string_id"), pa.int32())
    | {
        "cells": pa.map_(pa.int32(), pa.string()),
        "references": pa.map_(pa.int32(), pa.int32()),
    }
)

# `cells` maps column numbers to text. Every sheet has a row 1, even if it is empty. A row with a
# null `sheet` marks a file that couldn't be fully read.
SHEET_ROW_COLUMNS = ("file_name", "sheet", "row_no", "cells")

# Exceptions raised by truncated, encrypted or malformed archives.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    OverflowError,
    RuntimeError,
)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _split_xml_at_tag(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[str]:
    """Stream a part's raw XML, yielding the preamble and then one fragment per `tag` element."""
    stream = archive.open(part)
    is_utf16 = stream.peek(2)[:2] in (codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)
    reader = io.TextIOWrapper(stream, "utf-16" if is_utf16 else "utf-8-sig", newline="")
    buffer = ""
    while block := reader.read(CHUNK_CHARACTERS):
        buffer += block
        starts = [
            match.start() for match in re.finditer(rf"<(?:\w+:)?{tag}[\s/>]", buffer)
        ]
        yield from (
            buffer[start:end] for start, end in zip([0, *starts], starts) if end
        )
        buffer = buffer[starts[-1] :] if starts else buffer
    yield buffer


def _parse_elements(
    xml: str, tag: str, is_complete: bool = False
) -> list[ElementTree.Element]:
    """Parse all `tag` elements from a complete XML document or a prefix of one."""
    parser = ElementTree.XMLPullParser()
    parser.feed(xml)
    if is_complete:
        parser.close()
    return [
        element
        for _, element in parser.read_events()
        if element.tag.rpartition("}")[2] == tag
    ]


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate a string's text runs and unescape control characters such as _x000D_."""
    text = "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    return re.sub(
        "_x((?![Dd])[0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )


def _parse_row_cells(
    row: ElementTree.Element, shared_strings: dict[int, str] | None
) -> dict:
    """Parse a row into non-empty `cells` and unresolved string `references`, by column number."""
    cells, references, col_no = {}, {}, 0
    for cell in row.iterfind("{*}c"):
        letters = cell.get("r", "").rstrip("0123456789")
        explicit_col_no = sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        col_no = explicit_col_no or col_no + 1
        inline_string = cell.find("{*}is")
        text = (
            cell.findtext("{*}v")
            if inline_string is None
            else _extract_text(inline_string)
        )
        if not text or col_no in cells or col_no in references:
            continue
        if cell.get("t") == "s" and shared_strings is None:
            references[col_no] = int(text)
        elif text := shared_strings[int(text)] if cell.get("t") == "s" else text:
            cells[col_no] = text
    return {
        "cells": list(cells.items()),
        "references": list(references.items()) or None,
    }


def _iter_part_chunks(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[dict]:
    """Split a part into chunks at element boundaries, without parsing its XML."""
    elements = _split_xml_at_tag(archive, part, tag)
    preamble = next(elements)
    fragments = [preamble]
    size = 0
    offset = 0
    element_no = 0
    for element in elements:
        if size >= CHUNK_CHARACTERS:
            yield {"before": offset, "is_last": False, "xml": "".join(fragments)}
            fragments = [preamble]
            size = 0
            offset = element_no
        row_no_match = re.match(r"""[^>]*?\sr\s*=\s*["']([0-9]+)""", element)
        element_no = int(row_no_match[1]) if row_no_match else element_no + 1
        fragments.append(element)
        size += len(element)
    yield {"before": offset, "is_last": True, "xml": "".join(fragments)}


def _iter_workbook_chunks(content: bytes) -> Iterator[dict]:
    """Yield chunks of a workbook's sheets, and of its shared strings table if that is large."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    strings_part, strings_preamble, shared_strings = parts.get("sharedStrings"), "", []
    if (
        strings_part
        and archive.getinfo(strings_part).file_size > ATTACHED_STRINGS_BYTES
    ):
        shared_strings = None
        yield from _iter_part_chunks(archive, strings_part, "si")
    elif strings_part:
        strings_preamble, *shared_strings = _split_xml_at_tag(
            archive, strings_part, "si"
        )

    sheets = ElementTree.fromstring(archive.read(workbook_part)).findall(
        "{*}sheets/{*}sheet"
    )
    if not sheets:
        raise ValueError("a workbook has at least one sheet")
    for sheet in sheets:
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        for chunk in _iter_part_chunks(archive, parts[attributes["id"]], "row"):
            if shared_strings is not None:
                candidate_ids = set(
                    map(int, re.findall(r">\s*([0-9]{1,9})\s*<", chunk["xml"]))
                )
                chunk["string_ids"] = ids = sorted(
                    i for i in candidate_ids if i < len(shared_strings)
                )
                chunk["strings_xml"] = strings_preamble + "".join(
                    shared_strings[i] for i in ids
                )
            yield chunk | {"sheet": attributes["name"]}


def _chunk_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of files into `CHUNK_SCHEMA` records. Null `xml` marks a corrupt file."""
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            try:
                for chunk in _iter_workbook_chunks(content.as_py()):
                    yield pa.RecordBatch.from_pylist(
                        [{"file_name": name, **chunk}], CHUNK_SCHEMA
                    )
            except CORRUPT_FILE_ERRORS:
                yield pa.RecordBatch.from_pylist([{"file_name": name}], CHUNK_SCHEMA)


def _parse_chunk_rows(chunk: dict) -> Iterator[dict]:
    """Yield a chunk's shared strings or non-empty rows. A sheet's first chunk always emits row 1."""
    if chunk["sheet"] is None:
        items = enumerate(_parse_elements(chunk["xml"], "si"), chunk["before"])
        yield from (
            {"string_id": string_id, "text": _extract_text(item)}
            for string_id, item in items
        )
        return
    shared_strings = None
    if chunk["strings_xml"] is not None:
        shared_strings = dict(
            zip(
                chunk["string_ids"],
                map(_extract_text, _parse_elements(chunk["strings_xml"], "si")),
            )
        )
    header, row_no = {"cells": []}, chunk["before"]
    for row in _parse_elements(chunk["xml"], "row", chunk["is_last"]):
        row_no = int(row.get("r", row_no + 1))
        parsed_row = _parse_row_cells(row, shared_strings)
        if row_no == 1:
            header = parsed_row
        elif any(parsed_row.values()):
            yield parsed_row | {"row_no": row_no}
    if chunk["before"] == 0:
        yield header | {"row_no": 1}


def _parse_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse `CHUNK_SCHEMA` batches into `PARSED_ROW_SCHEMA` batches."""
    for batch in batches:
        for chunk in (row.as_py() for row in batch.to_struct_array()):
            sheet_key = {"file_name": chunk["file_name"], "sheet": chunk["sheet"]}
            output_batch = pa.RecordBatch.from_pylist(
                [{"file_name": chunk["file_name"]}], PARSED_ROW_SCHEMA
            )
            if chunk["xml"] is not None:
                with contextlib.suppress(*CORRUPT_FILE_ERRORS):
                    parsed_rows = [sheet_key | row for row in _parse_chunk_rows(chunk)]
                    output_batch = pa.RecordBatch.from_pylist(
                        parsed_rows, PARSED_ROW_SCHEMA
                    )
            yield output_batch


def _resolve_shared_strings(rows: DataFrame, strings_df: DataFrame) -> DataFrame:
    """Resolve string references into `SHEET_ROW_COLUMNS`. A missing string marks a corrupt file."""
    row_key = ["row_id", "file_name", "sheet", "row_no"]
    resolved_df = (
        rows.select(*row_key, F.explode("references").alias("col_no", "string_id"))
        .join(strings_df, ["file_name", "string_id"], "left")
        .drop("string_id")
    )
    cell_entry = F.when(F.col("text") != "", F.struct("col_no", "text"))
    return (
        rows.select(*row_key, F.explode("cells").alias("col_no", "text"))
        .unionByName(resolved_df)
        .groupBy(*row_key)
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list(cell_entry))).alias("cells"),
            F.bool_and(F.col("text").isNotNull()).alias("is_whole"),
        )
        .where((F.size("cells") > 0) | (F.col("row_no") == 1) | ~F.col("is_whole"))
        .select(
            "file_name",
            *[F.when(F.col("is_whole"), F.col(name)) for name in SHEET_ROW_COLUMNS[1:]],
        )
        .toDF(*SHEET_ROW_COLUMNS)
    )


def sheet_rows(files: DataFrame) -> DataFrame:
    """Read each `binaryFile` workbook once and return checkpointed `SHEET_ROW_COLUMNS` rows."""
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    # XML compresses about 10x in a shuffle, so size-based partitioning would create too few tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_shared_string = F.col("string_id").isNotNull()
    is_unresolved = F.col("references").isNotNull()
    observation = Observation()
    parsed_df = (
        files.select(F.substring_index("path", "/", -1).alias("file_name"), "content")
        .mapInArrow(_chunk_workbooks, from_arrow_schema(CHUNK_SCHEMA))
        .repartition(num_partitions, "file_name", "sheet", "before")
        .mapInArrow(_parse_chunks, from_arrow_schema(PARSED_ROW_SCHEMA))
        .withColumn("row_id", F.monotonically_increasing_id())
        .observe(observation, F.count("references").alias("unfilled"))
        .checkpoint()
    )
    rows_df = parsed_df.where(~is_shared_string & ~is_unresolved).select(
        *SHEET_ROW_COLUMNS
    )
    if observation.get["unfilled"] == 0:
        return rows_df
    strings_df = parsed_df.where(is_shared_string).select(
        "file_name", "string_id", "text"
    )
    return rows_df.unionByName(
        _resolve_shared_strings(parsed_df.where(is_unresolved), strings_df).checkpoint()
    )


def detect_workbook_layouts(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per file with its `status`, row counts and each field's column number."""
    is_sites_sheet = F.col("sheet") == rules.sites_sheet
    is_handling_sheet = F.col("sheet") == rules.handling_sheet
    is_header = F.col("row_no") == 1

    def find_column_number(headers: tuple[str, ...]) -> Column:
        """Return the number of the leftmost column with the most preferred header present."""
        positions = [
            F.array_position("headers", header).cast("int") - 1 for header in headers
        ]
        return F.coalesce(
            *[F.get(F.map_keys("cells"), position) for position in positions]
        )

    column_number_aggs = [
        F.min(F.when(sheet_filter, find_column_number(headers))).alias(f"{field}_col")
        for sheet_filter, fields in (
            (is_sites_sheet, SITE_HEADERS),
            (is_handling_sheet, OWNER_HEADERS),
        )
        for field, headers in fields.items()
    ]
    has_code_column = (
        is_handling_sheet & is_header & F.map_contains_key("cells", CODE_COLUMN)
    )
    status = (
        F.when(F.col("damaged_parts") > 0, "unreadable")
        .when(F.col("sites_sheets") == 0, "no_sites_sheet")
        .when(F.col("address1_col").isNull(), "no_address_column")
        .when(F.col("zip_col").isNull(), "no_zip_column")
        .when(F.col("handling_sheets") == 0, "no_handling_sheet")
        .when(F.col("code_columns") == 0, "no_code_column")
        .otherwise("ok")
    )
    return (
        rows.withColumn(
            "headers",
            F.when(is_header, F.transform(F.map_values("cells"), strip_space)),
        )
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("sheet").isNull()).alias("damaged_parts"),
            F.count_if(is_sites_sheet & is_header).alias("sites_sheets"),
            F.count_if(is_handling_sheet & is_header).alias("handling_sheets"),
            F.count_if(has_code_column).alias("code_columns"),
            F.count_if(is_sites_sheet & ~is_header).alias("site_rows"),
            F.count_if(is_handling_sheet & ~is_header).alias("handling_rows"),
            *column_number_aggs,
        )
        .withColumn("status", status)
        .checkpoint()
    )


def workbook_sites(rows: DataFrame, layouts: DataFrame, rules: Rules) -> DataFrame:
    """Return cleaned site rows from valid files, each with its last handling code in that file."""
    data_rows_df = rows.where(F.col("row_no") > 1).withColumn(
        "site_key", clean_key(F.try_element_at("cells", F.lit(KEY_COLUMN)))
    )
    # Grouping by a struct forces the join to reshuffle this side, so Spark can split a skewed key.
    latest_codes_df = (
        data_rows_df.where(F.col("sheet") == rules.handling_sheet)
        .groupBy(F.struct("file_name", "site_key").alias("key"))
        .agg(
            F.max_by(F.try_element_at("cells", F.lit(CODE_COLUMN)), "row_no").alias(
                "shcode"
            )
        )
        .select("key.*", "shcode")
    )
    field_values = {
        field: F.try_element_at("cells", f"{field}_col") for field in SITE_HEADERS
    }
    return (
        data_rows_df.where(F.col("sheet") == rules.sites_sheet)
        .join(layouts.where(F.col("status") == "ok"), "file_name")
        .join(latest_codes_df, ["file_name", "site_key"], "left")
        .select(
            "file_name",
            "row_no",
            "site_key",
            clean_directory_address(
                field_values["address1"], field_values["address2"]
            ).alias("address"),
            pad_zip(strip_space(field_values["zip"])).alias("zip_code"),
            F.coalesce("shcode", F.lit("")).alias("shcode"),
        )
    )


def get_latest_sites(
    files: DataFrame, rows: DataFrame, layouts: DataFrame, rules: Rules
) -> DataFrame:
    """Return the latest row per site key by `RECENCY_COLUMNS`, flagging barred sites `excluded`."""
    file_times_df = files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
    )
    return (
        workbook_sites(rows, layouts, rules)
        .where(F.col("site_key").isNotNull())
        .withColumn("excluded", is_barred("shcode", rules))
        .join(file_times_df, "file_name")
        .groupBy("site_key")
        .agg(F.max_by(F.struct("*"), F.struct(*RECENCY_COLUMNS)).alias("latest"))
        .select("latest.*")
    )


def _get_file_statuses(
    spark: SparkSession, folder: str, layouts: DataFrame, pattern: str
) -> DataFrame:
    """Return the status of every file in `folder`, including the empty files that Spark skips."""
    ignored_status = F.when(~matches_glob("file_name", pattern), "ignored")
    status = F.coalesce(ignored_status, "status", F.lit("unreadable"))
    is_ok = F.col("status") == "ok"
    return (
        list_files(spark, folder)
        .join(layouts, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            F.when(is_ok, F.col("site_rows")).alias("site_rows"),
            F.when(is_ok, F.col("handling_rows")).alias("handling_rows"),
        )
    )


def load_workbook_folder(
    spark: SparkSession, folder: str, output_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load files, rows and layouts, and list non-`ok` files in `<output_dir>/rejected_files`."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", rules.workbook_pattern)
        .load(folder)
    )
    rows_df = sheet_rows(files_df)
    layouts_df = detect_workbook_layouts(rows_df, rules)
    statuses_df = _get_file_statuses(spark, folder, layouts_df, rules.workbook_pattern)
    rejected_df = statuses_df.where(F.col("status") != "ok").select(
        "file_name", "status"
    )
    rejected_df.write.mode("overwrite").parquet(f"{output_dir}/rejected_files")
    return files_df, rows_df, layouts_df


def workbook_cells(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return every non-empty data cell from all sheets, with its normalized header.

    Headers are lowercased, with spaces and hyphens replaced and punctuation removed, so
    "Site-ID (key)" becomes `site_id_key` in every file. Unreadable files produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", rules.workbook_pattern)
        .load(folder)
    )
    rows_df = sheet_rows(files_df)

    def normalize_header(_: Column, text: Column) -> Column:
        return F.translate(F.lower(strip_space(text)), " -()?'", "__")

    headers_df = (
        rows_df.where(F.col("row_no") == 1)
        .join(
            rows_df.where(F.col("sheet").isNull()).select("file_name"),
            "file_name",
            "left_anti",
        )
        .select(
            "file_name",
            "sheet",
            F.transform_values("cells", normalize_header).alias("headers"),
        )
    )
    return (
        rows_df.where(F.col("row_no") > 1)
        .join(headers_df, ["file_name", "sheet"])
        .select("*", F.explode("cells").alias("col_no", "cell_text"))
        .withColumn("header", F.try_element_at("headers", "col_no"))
        .select("file_name", "sheet", "row_no", "col_no", "header", "cell_text")
    )


def workbook_validation(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Validate that each file has the required sheets and columns, reporting its first failure.

    All files that aren't `ok` are listed with the reason in `<output_dir>/rejected_files`.
    """
    output_dir = output_dir or new_output_dir(spark, "workbooks")
    _, _, layouts_df = load_workbook_folder(spark, folder, output_dir, rules)
    return _get_file_statuses(spark, folder, layouts_df, rules.workbook_pattern)


def workbook_directory(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a single site directory from all valid workbooks, excluding barred sites.

    Writes and returns `<output_dir>/workbook_sites`. Rejected files are listed with the reason in
    `<output_dir>/rejected_files`.
    """
    output_dir = output_dir or new_output_dir(spark, "workbooks")
    _, rows_df, layouts_df = load_workbook_folder(spark, folder, output_dir, rules)
    sites_df = workbook_sites(rows_df, layouts_df, rules).where(
        ~is_barred("shcode", rules)
    )
    sites_df.write.mode("overwrite").parquet(f"{output_dir}/workbook_sites")
    return spark.read.schema(sites_df.schema).parquet(f"{output_dir}/workbook_sites")


JOBS = (workbook_cells, workbook_validation, workbook_directory)
