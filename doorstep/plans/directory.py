"""Site directory jobs: select and clean the current snapshot, and track changes across snapshots.

Each directory file is a full snapshot with two sheets: sites and handling codes. Both can contain
duplicate keys. Deduplication always keeps the last row on the sheet for each key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.cleaning import (
    clean_key,
    clean_directory_address,
    is_barred,
    matches_glob,
    pad_zip,
    strip_space,
    extract_zip5,
)
from doorstep.functions.comparison import align_texts, difference_type
from doorstep.operators.partitioning import split_hot_keys
from doorstep.operators.similarity import similarity_self_join
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import (
    ensure_checkpoint_dir,
    new_output_dir,
    materialize_to_storage,
)
from doorstep.sources.versioned import VersionedTable

# Site attributes used for change detection. A site has changed if any of these differ.
ENTRY_COLUMNS = ("address", "zip_code", "shcode")

MASTER_SITES_SCHEMA = """
    site_key string, address string, zip_code string, shcode string, first_file string,
    last_file string, active boolean
"""


def list_snapshot_names(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Return snapshot file names, oldest first, ignoring drafts and other non-snapshot files."""
    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    files_df = directory_df.filter(
        matches_glob("file_name", rules.snapshot_pattern)
    ).select("file_name")
    return sorted(row.file_name for row in files_df.distinct().collect())


def get_current_snapshot(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> str:
    """Return the latest snapshot's file name. Filtering on a literal enables predicate pushdown."""
    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    snapshots_df = directory_df.filter(
        matches_glob("file_name", rules.snapshot_pattern)
    )
    latest = snapshots_df.select("file_name").orderBy(F.desc("file_name")).first()
    if latest is None:
        raise schemas.MissingInput(
            f"in {data_dir}: site_directory has no snapshot named {rules.snapshot_pattern}"
        )
    return latest.file_name


def clean_directory_rows(sheets: DataFrame, codes: DataFrame) -> DataFrame:
    """Clean the key, address and ZIP of site rows, and look up `shcode` from the same file."""
    # Keep the last row per key, even if its code is null. Grouping by a struct forces the join to
    # reshuffle this side; Spark skips skew-join optimization when a join reuses a shuffle.
    last_codes_df = (
        codes.groupBy(
            F.struct("file_name", clean_key("site_key").alias("site_key")).alias("key")
        )
        .agg(F.max_by("handling_code", "row_ord").alias("shcode"))
        .select("key.*", "shcode")
    )
    return (
        sheets.withColumn("site_key", clean_key("site_key"))
        .join(last_codes_df, ["file_name", "site_key"], "left")
        .withColumns(
            {
                "address": clean_directory_address("address1", "address2"),
                "zip_code": pad_zip(strip_space("zip")),
                "shcode": F.coalesce("shcode", F.lit("")),
            }
        )
        .withColumn("zip5", extract_zip5("zip_code"))
    )


def load_snapshot_rows(
    spark: SparkSession, data_dir: str, file_names: list[str]
) -> DataFrame:
    """Load and clean all rows of the given files with their handling codes, including barred sites."""
    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    codes_df = spark.read.schema(schemas.HANDLING_CODES_SCHEMA).parquet(
        f"{data_dir}/handling_codes.parquet"
    )
    file_filter = F.col("file_name").isin(file_names)
    return clean_directory_rows(
        directory_df.filter(file_filter), codes_df.filter(file_filter)
    )


def snapshot_entries(rows: DataFrame) -> DataFrame:
    """Deduplicate `load_snapshot_rows` output to one `entry` per file and key, dropping null keys."""
    return (
        rows.filter(F.col("site_key").isNotNull())
        .groupBy("file_name", "site_key")
        .agg(F.max_by(F.struct(*ENTRY_COLUMNS), "row_ord").alias("entry"))
    )


def load_matchable_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the current snapshot with raw and cleaned columns, excluding barred sites."""
    snapshot_df = load_snapshot_rows(
        spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
    )
    return snapshot_df.filter(~is_barred("shcode", rules))


def directory_prepare(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned current snapshot for address matching, excluding barred sites.

    Duplicate keys, duplicate addresses and empty addresses are retained so that every match can
    be traced to a source row.
    """
    return load_matchable_rows(spark, data_dir, rules).select(
        "row_ord", "site_key", "address", "zip_code", "zip5", "shcode"
    )


def snapshot_inventory(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Profile each directory file and flag the current snapshot.

    A sudden drop in row count, or a rise in missing keys, blank addresses or orphaned handling
    codes (those with no site row in the same file), indicates a bad delivery.
    """
    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    codes_df = spark.read.schema(schemas.HANDLING_CODES_SCHEMA).parquet(
        f"{data_dir}/handling_codes.parquet"
    )

    is_blank = strip_space(F.concat_ws("", "address1", "address2")) == ""
    site_rows_df = directory_df.select(
        "file_name", "site_key", is_blank.alias("is_blank")
    )
    code_rows_df = codes_df.select(
        "file_name", "site_key", F.lit(True).alias("is_code")
    )
    key_counts_df = (
        site_rows_df.unionByName(code_rows_df, allowMissingColumns=True)
        .groupBy("file_name", clean_key("site_key").alias("site_key"))
        .agg(
            F.count("is_blank").alias("sites"),
            F.count("is_code").alias("codes"),
            F.count_if("is_blank").alias("blanks"),
        )
    )

    has_key = F.col("site_key").isNotNull()
    has_site_rows = F.col("sites") > 0
    snapshot_names = list_snapshot_names(spark, data_dir, rules)
    return key_counts_df.groupBy(
        "file_name",
        F.col("file_name").isin(snapshot_names).alias("is_snapshot"),
        F.col("file_name").isin(snapshot_names[-1:]).alias("is_current"),
    ).agg(
        F.sum("sites").alias("site_rows"),
        F.sum("codes").alias("handling_rows"),
        F.count_if(has_key & has_site_rows).alias("site_keys"),
        F.sum(F.when(~has_key, F.col("sites")).otherwise(0)).alias("missing_keys"),
        F.sum("blanks").alias("blank_addresses"),
        F.sum(F.when(has_key & ~has_site_rows, F.col("codes")).otherwise(0)).alias(
            "orphan_codes"
        ),
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the sites added, removed or changed between the two latest snapshots.

    Entries are compared after cleaning, so case-only edits to a key or address are ignored. If
    there is only one snapshot, all its sites are reported as added.
    """
    latest_two = list_snapshot_names(spark, data_dir, rules)[-2:]
    is_current = F.col("file_name").isin(latest_two[-1:])
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        snapshot_entries(load_snapshot_rows(spark, data_dir, latest_two))
        .groupBy("site_key")
        .agg(
            F.max(F.when(~is_current, F.col("entry"))).alias("old"),
            F.max(F.when(is_current, F.col("entry"))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "site_key",
            change_type.alias("change_type"),
            *[
                F.col(side)[name].alias(f"{side}_{name}")
                for name in ENTRY_COLUMNS
                for side in ("old", "new")
            ],
        )
    )


def snapshot_continuity(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare consecutive snapshots to distinguish truncated deliveries from real changes.

    Counts retained, removed and added site keys; all keys in the first snapshot count as added.
    Closed sites are scattered across the sheet, whereas a missing final volume truncates it, so
    `lost_tail` counts the removed keys that came after the last retained key.

    A missing volume can also drop the handling rows of sites that are still listed, making barred
    sites matchable. `dropped_bars` counts those sites, and `lifted_bars` counts sites whose
    handling row still exists but no longer bars them. Rows without a key are ignored.
    """
    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    codes_df = spark.read.schema(schemas.HANDLING_CODES_SCHEMA).parquet(
        f"{data_dir}/handling_codes.parquet"
    )
    snapshot_names = list_snapshot_names(spark, data_dir, rules)
    snapshot_pairs_df = spark.createDataFrame(
        list(zip(snapshot_names, [None, *snapshot_names])),
        "file_name string, previous_file string",
    )

    code_struct = F.struct("row_ord", "handling_code").alias("code")
    site_status = F.struct(
        "row_ord",
        F.col("code").isNotNull().alias("has_code"),
        is_barred("code.handling_code", rules).alias("is_barred"),
    )
    status_df = materialize_to_storage(
        directory_df.select("file_name", "site_key", "row_ord")
        .unionByName(
            codes_df.select("file_name", "site_key", code_struct),
            allowMissingColumns=True,
        )
        .filter(F.col("file_name").isin(snapshot_names))
        .groupBy("file_name", clean_key("site_key").alias("site_key"))
        .agg(F.max("row_ord").alias("row_ord"), F.max("code").alias("code"))
        .dropna(subset=["site_key", "row_ord"])
        .select("file_name", "site_key", site_status.alias("new")),
        "listed-keys",
    )
    # Both broadcast tables are small: at most one row per snapshot.
    previous_df = status_df.toDF("previous_file", "site_key", "old")
    previous_df = previous_df.join(F.broadcast(snapshot_pairs_df), "previous_file")
    comparison_df = status_df.join(previous_df, ["file_name", "site_key"], "full")
    comparison_df = materialize_to_storage(
        comparison_df.select("file_name", "old", "new"), "compared-keys"
    )

    old, new = F.col("old"), F.col("new")
    is_retained = old.isNotNull() & new.isNotNull()
    is_unbarred = old.is_barred & ~new.is_barred
    last_retained_df = (
        comparison_df.filter(is_retained)
        .groupBy("file_name")
        .agg(F.max(old.row_ord).alias("last_kept"))
    )
    in_tail = F.coalesce(old.row_ord > F.col("last_kept"), old.isNotNull())
    counts_df = (
        comparison_df.join(F.broadcast(last_retained_df), "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.count_if(is_retained).alias("kept_keys"),
            F.count_if(new.isNull()).alias("lost_keys"),
            F.count_if(old.isNull()).alias("new_keys"),
            F.count_if(in_tail).alias("lost_tail"),
            F.count_if(is_unbarred & ~new.has_code).alias("dropped_bars"),
            F.count_if(is_unbarred & new.has_code).alias("lifted_bars"),
        )
    )
    return snapshot_pairs_df.join(counts_df, "file_name", "left").fillna(0)


def directory_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert the snapshots, oldest first, into `<output_dir>/master_sites` and return that table.

    Sites missing from a snapshot are soft-deleted (marked inactive) because existing links still
    reference them. Rows without a key are written to `<output_dir>/quarantine`. Each snapshot
    creates one table version, so later runs process only newer snapshots.
    """
    output_dir = output_dir or new_output_dir(spark, "directory")
    master_table = VersionedTable(
        spark, f"{output_dir}/master_sites", ["site_key"], MASTER_SITES_SCHEMA
    )
    high_watermark = master_table.latest_version() or ""
    pending_snapshots = [
        name
        for name in list_snapshot_names(spark, data_dir, rules)
        if name > high_watermark
    ]

    directory_df = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    (
        directory_df.filter(
            F.col("file_name").isin(pending_snapshots) & clean_key("site_key").isNull()
        )
        .write.partitionBy("file_name")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(f"{output_dir}/quarantine")
    )

    in_snapshot = F.col("entry").isNotNull()
    for snapshot in pending_snapshots:
        entries_df = snapshot_entries(load_snapshot_rows(spark, data_dir, [snapshot]))
        changes_df = (
            master_table.read()
            .join(entries_df, "site_key", "full")
            .filter(in_snapshot | F.col("active"))
            .select(
                "site_key",
                *[
                    F.coalesce(F.col("entry")[name], name).alias(name)
                    for name in ENTRY_COLUMNS
                ],
                F.coalesce("first_file", "file_name").alias("first_file"),
                F.coalesce("file_name", "last_file").alias("last_file"),
                in_snapshot.alias("active"),
            )
        )
        master_table.upsert(changes_df, version=snapshot)
    return master_table.read()


def directory_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each site's SCD Type 2 history to `<output_dir>/site_history` and return that table.

    A version is valid from `from_file` (inclusive) to `until_file` (exclusive, null for the current
    version). It ends when the entry changes or the site is absent from a snapshot.
    """
    output_dir = output_dir or new_output_dir(spark, "directory")
    snapshot_names = list_snapshot_names(spark, data_dir, rules)
    snapshot_array = F.lit(snapshot_names).cast("array<string>")
    next_file = F.get(
        snapshot_array, F.array_position(snapshot_array, F.col("file_name")).cast("int")
    )

    # A key has at most one entry per snapshot, so the window partitions stay small.
    site_window = Window.partitionBy("site_key").orderBy("file_name")
    is_same_version = (F.lag("next_file").over(site_window) == F.col("file_name")) & (
        F.lag("entry").over(site_window) == F.col("entry")
    )
    history_df = (
        snapshot_entries(load_snapshot_rows(spark, data_dir, snapshot_names))
        .withColumn("next_file", next_file)
        .withColumn("starts_version", ~is_same_version.eqNullSafe(True))
        .withColumn(
            "version", F.count_if("starts_version").over(site_window).cast("int")
        )
        .select("site_key", "version", "entry.*", "file_name", "next_file")
        .groupBy("site_key", "version", *ENTRY_COLUMNS)
        .agg(
            F.min("file_name").alias("from_file"),
            F.max_by("next_file", "file_name").alias("until_file"),
        )
    )
    history_df.write.mode("overwrite").parquet(f"{output_dir}/site_history")
    return spark.read.schema(history_df.schema).parquet(f"{output_dir}/site_history")


def handling_code_conflicts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the site keys with conflicting handling codes in the current snapshot.

    The last row takes precedence, so `order_matters` flags keys for which reordering the sheet
    could change whether the site is barred from matching.
    """
    codes_df = spark.read.schema(schemas.HANDLING_CODES_SCHEMA).parquet(
        f"{data_dir}/handling_codes.parquet"
    )

    is_barring_code = is_barred("code", rules)
    return (
        codes_df.filter(
            F.col("file_name") == get_current_snapshot(spark, data_dir, rules)
        )
        .groupBy(
            clean_key("site_key").alias("site_key"),
            F.coalesce("handling_code", F.lit("")).alias("code"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min("row_ord").alias("first_row"),
            F.max("row_ord").alias("last_row"),
        )
        .filter(F.col("site_key").isNotNull())
        .groupBy("site_key")
        .agg(
            F.sum("rows").alias("code_rows"),
            F.count("*").alias("distinct_codes"),
            F.min_by("code", "first_row").alias("first_code"),
            F.max_by("code", "last_row").alias("last_code"),
            F.max_by(is_barring_code, "last_row").alias("excluded"),
            (F.bool_or(is_barring_code) & ~F.bool_and(is_barring_code)).alias(
                "order_matters"
            ),
        )
        .filter(F.col("distinct_codes") > 1)
    )


def directory_near_duplicates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES, cutoff: int = 95
) -> DataFrame:
    """Find pairs of directory rows with duplicate or near-duplicate addresses, for cleanup.

    The similarity join runs on distinct addresses, and its results are then joined back to the
    rows. Hot keys (addresses with very many rows) are split into tiles to limit skew.
    """
    ensure_checkpoint_dir(spark)
    directory_df = (
        directory_prepare(spark, data_dir, rules)
        .drop("zip_code", "shcode")
        .checkpoint()
    )
    row_struct = F.struct("row_ord", "site_key", "zip5")

    # Emit both orderings: alignment is asymmetric, and either address may be on the earlier row.
    address_columns = ["address", "matched_address"]
    both_orderings = F.stack(
        F.lit(2), *address_columns, *reversed(address_columns)
    ).alias(*address_columns)
    exact_duplicates_df = (
        directory_df.groupBy("address")
        .count()
        .filter((F.col("address") != "") & (F.col("count") > 1))
        .select("address", F.col("address").alias("matched_address"))
        .withColumn("match_score", F.lit(100.0))
    )
    address_pairs_df = (
        similarity_self_join(directory_df, cutoff)
        .select(both_orderings, "match_score")
        .unionByName(exact_duplicates_df)
        .withColumn("blocks", align_texts("address", "matched_address"))
        .withColumn("difference_type", difference_type("blocks"))
        .drop("blocks")
        .checkpoint()
    )
    left_df, right_df = split_hot_keys(
        directory_df.select("address", row_struct.alias("a")).join(
            address_pairs_df, "address"
        ),
        directory_df.select(
            F.col("address").alias("matched_address"), row_struct.alias("b")
        ),
        "matched_address",
    )
    return (
        left_df.join(right_df, ["matched_address", "tile"])
        .filter(F.col("a.row_ord") < F.col("b.row_ord"))
        .select(
            F.col("a.row_ord").alias("row_ord_a"),
            F.col("b.row_ord").alias("row_ord_b"),
            "match_score",
            (F.col("a.site_key") == F.col("b.site_key"))
            .eqNullSafe(True)
            .alias("same_key"),
            (F.col("a.zip5") == F.col("b.zip5")).alias("zip_match"),
            "difference_type",
        )
    )


JOBS = (
    directory_prepare,
    snapshot_inventory,
    snapshot_diff,
    snapshot_continuity,
    directory_upsert,
    directory_history,
    handling_code_conflicts,
    directory_near_duplicates,
)
