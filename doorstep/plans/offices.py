"""Reconcile the site lists submitted by offices against the directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import extract_zip5
from doorstep.functions.comparison import similarity
from doorstep.operators.similarity import best_matches
from doorstep.plans.directory import get_current_snapshot, load_snapshot_rows
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import new_output_dir, publishing
from doorstep.sources.workbooks import get_latest_sites, load_workbook_folder

# Columns of the matched directory row to include in the output.
MATCH_COLUMNS = ("row_ord", "matched_key", "matched_address", "matched_zip")

# Staff worklists and the outcomes routed to each.
OUTCOMES_BY_WORKLIST = {
    "proposals": ("new", "changed"),
    "review": ("possible_duplicate",),
}


def reconcile_sites(sites: DataFrame, directory: DataFrame, cutoff: int) -> DataFrame:
    """Match each office site to a directory row and classify the outcome."""
    candidates = directory.select(
        "row_ord",
        F.col("site_key").alias("matched_key"),
        F.col("address").alias("matched_address"),
        F.col("zip_code").alias("matched_zip"),
    )
    last_row_per_key = (
        candidates.filter(F.col("matched_key").isNotNull())
        .groupBy(F.col("matched_key").alias("site_key"))
        .agg(F.max(F.struct(*MATCH_COLUMNS)).alias("listed"))
    )
    has_address = F.col("address") != ""
    joined = (
        sites.join(last_row_per_key, "site_key", "left")
        .withColumn("listed", F.when(has_address, F.col("listed")))
        .checkpoint()
    )
    key_matches = joined.filter(F.col("listed").isNotNull()).select(
        *sites.columns,
        "listed.*",
        similarity("address", F.col("listed.matched_address")).alias("match_score"),
    )
    unmatched = joined.filter(F.col("listed").isNull()).drop("listed")
    fuzzy_matches = best_matches(
        unmatched, candidates.withColumnRenamed("matched_address", "address"), cutoff
    )

    is_matched = F.col("row_ord").isNotNull()
    outcome = (
        F.when(~has_address, "no_address")
        .when(~is_matched, "new")
        .when(~F.col("site_key").eqNullSafe(F.col("matched_key")), "possible_duplicate")
        .when(
            (F.col("address") == F.col("matched_address")) & F.col("zip_match"),
            "confirmed",
        )
        .otherwise("changed")
    )
    return (
        key_matches.unionByName(unmatched.join(fuzzy_matches, "address", "left"))
        .withColumn(
            "zip_match",
            F.when(is_matched, extract_zip5("zip_code") == extract_zip5("matched_zip")),
        )
        .select(
            *sites.columns,
            outcome.alias("outcome"),
            *MATCH_COLUMNS,
            F.coalesce("match_score", F.lit(0.0)).alias("match_score"),
            "zip_match",
        )
    )


def office_list_reconcile(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile the sites in office workbooks against the directory and publish the worklists.

    Each site is taken from its most recently modified file and compared to the last row with the
    same key in the current snapshot. It is 'confirmed' if address and ZIP match, otherwise
    'changed'. A site with an unmatched key is a 'possible_duplicate' of its best address match, or
    'new' if there is none. A site without an address is 'no_address'. Barred sites are included on
    both sides because they must not be duplicated either.

    The directory is not modified. New and changed sites are published under
    `<output_dir>/office_lists` as `proposals`, and possible duplicates as `review`. Workbooks that
    fail validation are listed with the reason in `<output_dir>/rejected_files`.
    """
    schemas.check_tables(spark, data_dir, ("site_directory", "handling_codes"))
    output_dir = output_dir or new_output_dir(spark, "offices")
    directory = load_snapshot_rows(
        spark, data_dir, [get_current_snapshot(spark, data_dir, rules)]
    )
    sites = get_latest_sites(
        *load_workbook_folder(spark, workbook_dir, output_dir, rules), rules
    ).select("site_key", "file_name", "address", "zip_code")
    reconciled = reconcile_sites(sites, directory, rules.cutoff).checkpoint()
    with publishing(spark, f"{output_dir}/office_lists") as run_dir:
        for name, outcomes in OUTCOMES_BY_WORKLIST.items():
            reconciled.filter(F.col("outcome").isin(*outcomes)).write.parquet(
                f"{run_dir}/{name}"
            )
    return reconciled


JOBS = (office_list_reconcile,)
