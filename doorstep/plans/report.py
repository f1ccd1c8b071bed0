"""Jobs for the daily reconciliation report and its variants.

The report lists the worklist rows whose address fuzzy-matches a directory entry, along with the
match score and the differences. Unmatched rows are excluded.

Each run writes to its own folder under `<output_dir>/MMDDYYYY`, partitioned by confidence tier,
and then commits a pointer to it. `published_report` follows that pointer.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doorstep.functions.cleaning import is_barred, score_to_tier, extract_zip5
from doorstep.functions.comparison import (
    align_texts,
    difference_type,
    highlight_differences,
)
from doorstep.operators.partitioning import number_first_rows, number_rows
from doorstep.operators.similarity import best_matches
from doorstep.plans.directory import get_current_snapshot, load_snapshot_rows
from doorstep.plans.worklist import (
    WORKLIST_TABLES,
    build_worklist_rows,
    eligibility_checks,
    eligible_pairs,
    number_in_report_order,
    worklist_prepare,
)
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import (
    LOSSLESS_CSV_READ,
    LOSSLESS_CSV_WRITE,
    ensure_checkpoint_dir,
    new_output_dir,
    get_last_published_run,
    publishing,
)
from doorstep.sources.workbooks import workbook_directory

REPORT_TABLES = (*WORKLIST_TABLES, "site_directory", "handling_codes")

REPORT_COLUMNS = (
    "position",
    "address",
    "zip_code",
    "shcode",
    "matched_address",
    "matched_zip",
    "match_score",
    "difference_type",
    "differences",
    "outreach_id",
    "regional_assignment",
    "zip_match",
    "tier",
)


def find_best_directory_matches(
    worklist: DataFrame, directory: DataFrame, rules: Rules
) -> DataFrame:
    """Return the best non-barred directory match per worklist address. Ties go to the first row."""
    candidates = directory.filter(~is_barred("shcode", rules)).select(
        "address", "row_ord", "shcode", F.col("zip_code").alias("matched_zip")
    )
    return best_matches(worklist, candidates, rules.cutoff)


def explain_matches(
    worklist: DataFrame, top_matches: DataFrame, rules: Rules
) -> DataFrame:
    """Join worklist rows to their best match and add the differences, a ZIP check and a tier.

    `zip_match` is informational and doesn't filter rows. It is also true if neither side has
    a five-digit ZIP.
    """
    match_details = top_matches.withColumn(
        "blocks", align_texts("address", "matched_address")
    ).select(
        *top_matches.columns,
        difference_type("blocks").alias("difference_type"),
        highlight_differences("blocks").alias("differences"),
        score_to_tier(F.col("match_score"), rules).alias("tier"),
    )
    return worklist.join(match_details, "address").withColumn(
        "zip_match", extract_zip5("zip_code") == extract_zip5("matched_zip")
    )


def _positional_matches(
    worklist: DataFrame, directory: DataFrame, rules: Rules
) -> DataFrame:
    """Reproduce the legacy spreadsheet matches by joining worklist and directory on row position."""
    directory_rows = directory.select(
        "row_ord",
        "shcode",
        F.col("address").alias("pasted_address"),
        F.col("zip_code").alias("pasted_zip"),
    )
    numbered_directory = number_first_rows(
        directory_rows, "row_ord", "position", worklist.count()
    )
    joined = (
        worklist.select("position", "address", "zip_code")
        .join(numbered_directory, "position", "left")
        .fillna("", ["shcode", "pasted_address", "pasted_zip"])
        .filter(~is_barred("shcode", rules))
        .checkpoint()
    )
    candidates = joined.select(
        F.col("pasted_address").alias("address"),
        F.col("position").alias("matched_position"),
        F.col("pasted_zip").alias("matched_zip"),
    )
    blank_match = (
        candidates.filter(F.col("address") == "")
        .groupBy("address")
        .agg(F.min_by("matched_zip", "matched_position").alias("matched_zip"))
        .withColumns({"matched_address": F.lit(""), "match_score": F.lit(100.0)})
    )
    first_row_per_address = worklist.groupBy("address").agg(
        F.min_by("outreach_id", "position").alias("outreach_id"),
        F.min_by("regional_assignment", "position").alias("regional_assignment"),
    )
    top_matches = (
        best_matches(joined, candidates, rules.cutoff)
        .drop("matched_position")
        .unionByName(blank_match)
        .join(first_row_per_address, "address")
        .checkpoint()
    )
    return explain_matches(joined, top_matches, rules)


def published_report(
    spark: SparkSession, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read the report from the last successful run for the run date.

    The result stays readable whether later runs fail or succeed. Raises `MissingInput` if no
    run has completed for that date.
    """
    run = get_last_published_run(spark, f"{output_dir}/{rules.run_date:%m%d%Y}")
    if run is None:
        raise schemas.MissingInput(
            f"in {output_dir}: no report is published for {rules.run_date}"
        )
    schema = StructType.fromJson(run["schema"])
    options = LOSSLESS_CSV_READ if run["format"] == "csv" else {}
    return spark.read.load(run["path"], run["format"], schema, **options).select(
        *schema.names
    )


def _publish_report(
    report: DataFrame, output_dir: str, rules: Rules, as_csv: bool
) -> DataFrame:
    """Replace the run date's report, in worklist order within each tier, and read it back."""
    spark = report.sparkSession
    report_dir = f"{output_dir}/{rules.run_date:%m%d%Y}"
    # Cast IDs to strings so that spreadsheets don't round them.
    report = report.withColumn("outreach_id", F.col("outreach_id").cast("string"))
    file_format, options = ("csv", LOSSLESS_CSV_WRITE) if as_csv else ("parquet", {})
    with publishing(
        spark, report_dir, format=file_format, schema=report.schema.jsonValue()
    ) as run_dir:
        report.orderBy("tier", "position").write.save(
            run_dir, file_format, partitionBy="tier", **options
        )
    return published_report(spark, output_dir, rules)


def reconcile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    positional: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Extract the worklist, match it to the directory and publish the daily report by tier.

    The run date and cutoffs come from `rules`. For `positional`, see `reconcile_positional`.
    Returns the published rows. Raises `MissingInput` before writing anything if a table,
    column or directory snapshot is missing.
    """
    schemas.check_tables(spark, data_dir, REPORT_TABLES)
    output_dir = output_dir or new_output_dir(spark, "report")

    directory = load_snapshot_rows(
        spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
    )
    worklist = worklist_prepare(spark, data_dir, rules)
    if positional:
        matches = _positional_matches(worklist, directory, rules)
    else:
        top_matches = find_best_directory_matches(worklist, directory, rules)
        matches = explain_matches(worklist, top_matches, rules)
    return _publish_report(matches.select(*REPORT_COLUMNS), output_dir, rules, as_csv)


def reconcile_positional(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the daily report in legacy positional mode to reproduce historical reports.

    Those reports aligned the directory and the worklist by row position in a spreadsheet. The
    resulting bugs are intentionally preserved:

    - Directory rows beyond the end of the worklist are never candidates.
    - Filtering out a barred site also drops the unrelated worklist row at the same position.
    - `shcode` comes from the directory row at the same position, not from the matched row.
    - Rows that share an address all show the outreach and owner of the first such row.
    - A blank address matches a blank directory cell with a score of 100.
    """
    return reconcile_report(spark, data_dir, output_dir, rules, positional=True)


def reconcile_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    as_csv: bool = False,
) -> DataFrame:
    """Run the daily report against raw workbooks, recording each match's source file and row.

    An invalid file doesn't fail the run. The site directory used and the list of rejected files
    are written to `<output_dir>/directory_MMDDYYYY`.
    """
    schemas.check_tables(spark, data_dir, WORKLIST_TABLES)
    output_dir = output_dir or new_output_dir(spark, "report")
    directory_dir = f"{output_dir}/directory_{rules.run_date:%m%d%Y}"
    directory = workbook_directory(spark, workbook_dir, directory_dir, rules)

    # Break ties by file name descending, then row number ascending.
    candidates = number_rows(
        directory, [F.desc("file_name"), "row_no"], "precedence"
    ).select(
        "address",
        "precedence",
        "file_name",
        "row_no",
        "shcode",
        F.col("zip_code").alias("matched_zip"),
    )
    worklist = worklist_prepare(spark, data_dir, rules)
    matches = explain_matches(
        worklist, best_matches(worklist, candidates, rules.cutoff), rules
    )
    report = matches.select(*REPORT_COLUMNS, "file_name", "row_no")
    return _publish_report(report, output_dir, rules, as_csv)


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_date: date,
    last_date: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill missing reports for a date range and return row counts per run date and tier.

    A date is complete only once its write is committed, so the job is resumable. Every date uses
    the current source tables; only the set of projects still due varies. Missing reports are
    written as Parquet.
    """
    if last_date < first_date:
        raise ValueError(
            f"the range of run dates is empty: {first_date} to {last_date}"
        )
    schemas.check_tables(spark, data_dir, REPORT_TABLES)
    ensure_checkpoint_dir(spark)
    run_dates = [
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    directory = load_snapshot_rows(
        spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
    )

    # Projects only drop out as due dates pass, so the earliest worklist is a superset of later ones.
    # Scan the large tables and run the similarity search once, then reuse the results for each date.
    pairs = top_matches = None
    for run_date in run_dates:
        if get_last_published_run(spark, f"{output_dir}/{run_date:%m%d%Y}"):
            continue
        run_rules = replace(rules, run_date=run_date)
        if pairs is None:
            pairs = eligible_pairs(spark, data_dir, run_rules).checkpoint()
        due_pairs = pairs.filter(eligibility_checks(run_rules)["due"])
        worklist_rows = build_worklist_rows(
            spark, data_dir, due_pairs, run_rules, brief=True
        )
        worklist = number_in_report_order(worklist_rows, rules)
        if top_matches is None:
            top_matches = find_best_directory_matches(worklist, directory, rules)
        matches = explain_matches(worklist, top_matches, rules)
        _publish_report(
            matches.select(*REPORT_COLUMNS), output_dir, run_rules, as_csv=False
        )

    reports = [
        published_report(spark, output_dir, replace(rules, run_date=run_date))
        .select("outreach_id", "zip_match", "tier")
        .withColumn("run_date", F.lit(run_date))
        for run_date in run_dates
    ]
    totals = (
        reduce(DataFrame.unionByName, reports)
        .groupBy("run_date", "tier")
        .agg(
            F.count("*").alias("report_rows"),
            F.count_distinct("outreach_id").alias("outreaches"),
            F.count_if("zip_match").alias("zip_matches"),
        )
    )
    return (
        spark.range(1)
        .select(F.explode(F.lit(run_dates)).alias("run_date"))
        .withColumn("tier", F.explode(F.lit(list(rules.tiers))))
        .withColumn("stamp", F.date_format("run_date", "MMddyyyy"))
        .join(totals, ["run_date", "tier"], "left")
        .fillna(0)
    )


def positional_impact(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return worklist rows that differ between the legacy and current reports, with the reason."""
    directory = load_snapshot_rows(
        spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
    )
    worklist = worklist_prepare(spark, data_dir, rules)
    top_matches = find_best_directory_matches(worklist, directory, rules)
    match_fields = F.struct(
        "matched_address", "matched_zip", "outreach_id", "shcode", "match_score"
    )
    legacy_report = _positional_matches(worklist, directory, rules).select(
        "position", match_fields.alias("legacy")
    )

    legacy = F.col("legacy")
    is_matched = F.col("match_score").isNotNull()
    effect = (
        F.when(is_matched & legacy.isNull(), "lost")
        .when(~is_matched & legacy.isNotNull(), "spurious")
        .when(F.col("matched_address") != legacy["matched_address"], "other_site")
        .when(F.col("matched_zip") != legacy["matched_zip"], "other_site")
        .when(F.col("outreach_id") != legacy["outreach_id"], "other_outreach")
        .when(F.col("shcode") != legacy["shcode"], "other_code")
    )
    return (
        worklist.join(top_matches, "address", "left")
        .join(legacy_report, "position", "left")
        .select(
            "position",
            "outreach_id",
            effect.alias("effect"),
            "match_score",
            legacy["match_score"].alias("legacy_score"),
        )
        .filter(F.col("effect").isNotNull())
    )


JOBS = (
    reconcile_report,
    reconcile_positional,
    reconcile_from_workbooks,
    published_report,
    report_backfill,
    positional_impact,
)
