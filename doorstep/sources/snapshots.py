"""Sync the site_directory and handling_codes tables with the directory's drop folder.

A snapshot is either a single workbook or a set of volumes, such as `directory_X_vol001.xlsx`, that
are concatenated in name order to form `directory_X.xlsx`. Both tables are partitioned by snapshot.

A *manifest* records every loaded volume with its size and modification time. Each run diffs it
against the folder to detect added, changed and removed volumes. After any sequence of changes, the
tables contain the same rows as a full reload, in the same order within each snapshot. Only the
`row_ord` values differ, because they are never reused.
"""

import itertools
import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.cleaning import matches_glob
from doorstep.operators.partitioning import number_rows
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import (
    list_files,
    new_output_dir,
    replacing,
    mark_superseded,
)
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workbooks import (
    CODE_COLUMN,
    KEY_COLUMN,
    OWNER_HEADERS,
    SITE_HEADERS,
    sheet_rows,
    detect_workbook_layouts,
)

# `status` is a `workbook_validation` status, 'withdrawn', or 'pending' while a load is in progress.
# `is_loaded` means the file's rows are in the tables, which requires all volumes to be valid.
MANIFEST_SCHEMA = """
    file_name string, snapshot string, volume bigint, missing_before bigint, length bigint,
    modified_at timestamp, status string, site_rows bigint, handling_rows bigint, file_no bigint,
    is_loaded boolean
"""

# Matches the volume suffix, just before the extension, in a multi-volume snapshot's file names.
VOLUME_SUFFIX_PATTERN = r"_vol([0-9]+)(?=\.[^.]*\z)"


class VolumeGapWarning(UserWarning):
    """The current snapshot skips a volume number, so sites or their codes may be missing."""


class IncompleteSnapshotWarning(UserWarning):
    """The current snapshot's row count dropped, so its last volumes may not have arrived yet."""


def _warn_or_raise(warning: UserWarning, rules: Rules) -> None:
    """Warn about a possibly missing volume, or raise if `rules.require_all_volumes` is set."""
    if rules.require_all_volumes:
        raise schemas.MissingInput(str(warning))
    warnings.warn(warning, stacklevel=3)


def _load_workbooks(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", rules.snapshot_pattern
    )
    return reader.load(folder)


def _list_delivered_files(spark: SparkSession, folder: str, rules: Rules) -> DataFrame:
    """List delivered files with the first six `MANIFEST_SCHEMA` columns, without opening them."""
    file_stats = _load_workbooks(spark, folder, rules).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        "length",
        F.col("modificationTime").alias("modified_at"),
    )
    volume_window = Window.partitionBy("snapshot").orderBy("volume", "file_name")
    gap_size = F.col("volume") - F.zeroifnull(F.lag("volume").over(volume_window)) - 1
    return (
        list_files(spark, folder)
        .filter(matches_glob("file_name", rules.snapshot_pattern))
        .withColumn(
            "snapshot", F.regexp_replace("file_name", VOLUME_SUFFIX_PATTERN, "")
        )
        .withColumn(
            "volume",
            F.regexp_extract("file_name", VOLUME_SUFFIX_PATTERN, 1).try_cast("long"),
        )
        .withColumn("missing_before", F.greatest(gap_size, F.lit(0)))
        .join(file_stats, "file_name", "left")
        .fillna(0, ["length"])
        .checkpoint()
    )


def snapshot_volumes(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize each snapshot's volumes, detecting gaps and duplicates from file names alone.

    Volumes are numbered from 1. `missing_volumes` counts the numbers missing below the highest one,
    and `first_missing` is the lowest of them. `repeated_volumes` counts duplicate volume numbers,
    such as vol1 and vol001. A missing last volume leaves no gap, so it is not detected.
    """
    delivered = _list_delivered_files(spark, folder, rules)
    current = delivered.agg(F.max("snapshot")).first()[0]
    first_missing = F.when(
        F.col("missing_before") > 0, F.col("volume") - F.col("missing_before")
    )
    return delivered.groupBy(
        "snapshot", (F.col("snapshot") == current).alias("is_current")
    ).agg(
        F.count("*").alias("files"),
        F.sum("length").alias("bytes"),
        F.sum("missing_before").alias("missing_volumes"),
        F.min(first_missing).alias("first_missing"),
        (F.count("volume") - F.count_distinct("volume")).alias("repeated_volumes"),
    )


def _resolve_current_snapshot(delivered: DataFrame, folder: str, rules: Rules) -> str:
    """Return the snapshot name that sorts last. On a volume gap, warn or raise per `rules`."""
    after_gap = F.min(F.when(F.col("missing_before") > 0, F.col("file_name"))).alias(
        "after_gap"
    )
    latest = (
        delivered.groupBy("snapshot")
        .agg(F.sum("missing_before").alias("missing"), after_gap)
        .orderBy(F.desc("snapshot"))
        .first()
    )
    if latest is None:
        raise schemas.MissingInput(
            f"in {folder}: no workbook is named {rules.snapshot_pattern}"
        )
    if latest.missing:
        message = (
            f"in {folder}: {latest.snapshot} lacks {latest.missing} of its volumes"
        )
        _warn_or_raise(
            VolumeGapWarning(f"{message}, the first of them before {latest.after_gap}"),
            rules,
        )
    return latest.snapshot


def _check_snapshot_size(entries: DataFrame, folder: str, rules: Rules) -> None:
    """Compare the current snapshot's manifest row counts with the previous valid snapshot's."""
    sheets = {"site_rows": rules.sites_sheet, "handling_rows": rules.handling_sheet}
    counts = (
        entries.filter("is_loaded")
        .groupBy("snapshot")
        .agg(*[F.sum(c).alias(c) for c in sheets])
    )
    for current, previous in itertools.pairwise(
        counts.fillna(0).orderBy(F.desc("snapshot")).take(2)
    ):
        violations = [
            f"{current[count_col]} {sheet} rows where {previous.snapshot} has {previous[count_col]}"
            for count_col, sheet in sheets.items()
            if current[count_col] < rules.least_row_share * previous[count_col]
        ]
        if violations:
            message = f"in {folder}: {current.snapshot} has {', and '.join(violations)}"
            _warn_or_raise(IncompleteSnapshotWarning(message), rules)


def _directory_tables(
    rows: DataFrame, volumes: DataFrame, rules: Rules
) -> dict[str, DataFrame]:
    """Build both tables from the volumes' rows, in write order: handling codes first."""
    data_rows = rows.filter(F.col("row_no") > 1).join(volumes, "file_name")
    key_columns = [
        (F.shiftleft("file_no", 32) + F.col("row_no")).alias("row_ord"),
        "snapshot",
        F.try_element_at("cells", F.lit(KEY_COLUMN)).alias("site_key"),
    ]
    codes = data_rows.filter(F.col("sheet") == rules.handling_sheet).select(
        *key_columns,
        *[
            F.try_element_at("cells", f"{field}_col").alias(field)
            for field in OWNER_HEADERS
        ],
        F.try_element_at("cells", F.lit(CODE_COLUMN)).alias("handling_code"),
    )
    sites = data_rows.filter(F.col("sheet") == rules.sites_sheet).select(
        *key_columns,
        *[
            F.try_element_at("cells", f"{field}_col").alias(field)
            for field in SITE_HEADERS
        ],
    )
    return {"handling_codes": codes, "site_directory": sites}


def _manifest_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/snapshot_files", ["file_name"], MANIFEST_SCHEMA
    )


def load_snapshots(
    spark: SparkSession, folder: str, output_dir: str, rules: Rules
) -> str:
    """Run the incremental load for `snapshot_ingest` and return the current snapshot's name."""
    delivered = _list_delivered_files(spark, folder, rules)
    current = _resolve_current_snapshot(delivered, folder, rules)
    manifest = _manifest_table(spark, output_dir)
    sheets = [rules.sites_sheet, rules.handling_sheet]
    metadata = manifest.note()
    tracked = manifest.read().filter(F.col("status") != "withdrawn")

    # A snapshot is stale unless all its files are processed and match between folder and manifest.
    # An invalid snapshot also counts as processed until it becomes the current one.
    is_processed = F.col("is_loaded") | (F.col("snapshot") != current)
    is_processed &= (F.col("status") != "pending") & F.lit(
        metadata.get("sheets") == sheets
    )
    fingerprint_columns = ["file_name", "snapshot", "length", "modified_at"]
    match_counts = (
        delivered.select(*fingerprint_columns, F.lit(True).alias("is_settled"))
        .unionByName(
            tracked.select(*fingerprint_columns, is_processed.alias("is_settled"))
        )
        .groupBy(*fingerprint_columns)
        .agg(F.count_if("is_settled").alias("sides"))
    )
    stale_snapshots = (
        match_counts.filter(F.col("sides") < 2).select("snapshot").distinct()
    )
    stale_names = sorted(row.snapshot for row in stale_snapshots.collect())
    if not stale_names:
        _check_snapshot_size(tracked, folder, rules)
        return current

    # Filter on `_metadata` to avoid opening the other files. Its file names are URL-encoded.
    decoded_name = F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    )
    is_stale = F.regexp_replace(decoded_name, VOLUME_SUFFIX_PATTERN, "").isin(
        stale_names
    )
    rows = sheet_rows(_load_workbooks(spark, folder, rules).filter(is_stale))
    validated_files = (
        delivered.filter(F.col("snapshot").isin(stale_names))
        .join(detect_workbook_layouts(rows, rules), "file_name", "left")
        .fillna("unreadable", ["status"])
    )
    volumes = number_rows(validated_files, ["file_name"], "file_no")
    error = F.when(F.col("status") != "ok", F.concat_ws(" is ", "file_name", "status"))
    summaries = (
        volumes.groupBy("snapshot")
        .agg(F.min(error).alias("fault"), F.count("*"))
        .collect()
    )
    errors = {row.snapshot: row.fault for row in summaries}
    if errors.get(current):
        raise schemas.MissingInput(
            f"in {folder}: the last snapshot is faulty: {errors[current]}"
        )

    valid_names = [name for name in errors if not errors[name]]
    file_no_offset = metadata.get("files", 0)
    metadata = {
        "sheets": sheets,
        "files": file_no_offset + sum(count for *_, count in summaries),
    }
    volumes = volumes.withColumns(
        {
            "file_no": F.col("file_no") + file_no_offset,
            "is_loaded": F.col("snapshot").isin(valid_names),
        }
    )
    withdrawn = tracked.join(delivered, "file_name", "left_anti").withColumns(
        {
            "status": F.lit("withdrawn"),
            "missing_before": F.lit(0),
            "is_loaded": F.lit(False),
        }
    )
    entries = volumes.select(*tracked.columns).unionByName(withdrawn).checkpoint()
    _check_snapshot_size(
        tracked.filter(~F.col("snapshot").isin(stale_names)).unionByName(entries),
        folder,
        rules,
    )

    # Mark the manifest entries as pending before writing, so an interrupted load is retried
    # even if the folder has since reverted to match the previous manifest.
    pending = entries.withColumns(
        {"status": F.lit("pending"), "is_loaded": F.lit(False)}
    )
    manifest.upsert(pending, manifest.next_version(), metadata)
    tables = _directory_tables(rows, volumes, rules)
    for snapshot in stale_names:
        # Write codes first and remove them last, so no run sees sites without their barred codes.
        for name in tables if snapshot in valid_names else reversed(tables):
            partition_dir = (
                f"{output_dir}/{name}.parquet/file_name={snapshot.replace('%', '%25')}"
            )
            if snapshot in valid_names:
                with replacing(spark, partition_dir) as staging_dir:
                    snapshot_rows = tables[name].filter(F.col("snapshot") == snapshot)
                    snapshot_rows.drop("snapshot").write.parquet(staging_dir)
            else:
                mark_superseded(spark, partition_dir)
    manifest.upsert(entries, manifest.next_version(), metadata)
    return current


def snapshot_ingest(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the directory workbooks into the site_directory and handling_codes tables.

    To supply the directory to the daily run, pass its input table folder as `output_dir`. Cell
    values are copied unchanged. A snapshot is reparsed only if one of its volumes was added,
    changed or removed. A snapshot that was removed or has an invalid volume is dropped from the
    tables entirely, so every snapshot to be retained must stay in the folder.

    The current snapshot is the one whose name sorts last. If it is invalid, or if there is none,
    `MissingInput` is raised before anything is written. It is also raised if that snapshot has
    no sites. A gap in its volume numbers emits a `VolumeGapWarning`. A missing last volume leaves
    no gap, so a sheet that falls below `least_row_share` of its previous row count emits an
    `IncompleteSnapshotWarning`. Returns the site_directory table.
    """
    output_dir = output_dir or new_output_dir(spark, "snapshots")
    current = load_snapshots(spark, folder, output_dir, rules)
    table_dir = f"{output_dir}/site_directory.parquet"
    sites = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(table_dir)
    if sites.filter(F.col("file_name") == current).isEmpty():
        raise schemas.MissingInput(
            f"in {folder}: the current snapshot {current} lists no site"
        )
    return sites.select("row_ord", "file_name", "site_key", *SITE_HEADERS)


def snapshot_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the manifest entry of every file `snapshot_ingest` has processed for `output_dir`.

    `status` is 'ok', the file's first validation error, 'withdrawn' if it was removed from the
    folder, or 'pending' if its load was interrupted. `missing_before` counts the volume numbers
    skipped immediately before this one. Row counts are null unless `is_loaded` is true.
    """
    counts = [
        F.when(F.col("is_loaded"), F.col(c)).alias(c)
        for c in ("site_rows", "handling_rows")
    ]
    output_columns = [
        "file_name",
        "snapshot",
        "volume",
        "missing_before",
        "status",
        "is_loaded",
    ]
    return _manifest_table(spark, output_dir).read().select(*output_columns, *counts)


JOBS = (snapshot_volumes, snapshot_ingest, snapshot_manifest)
