"""Cleaning, owner assignment and data quality audits for sites and related operational tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import (
    lookup_sub_region,
    pad_zip,
    regional_owner,
    clean_site_address,
    sub_region_or_default,
    extract_zip5,
)
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import ensure_checkpoint_dir, new_output_dir

# Values at least this long are assumed to be pasted directions rather than addresses.
LONG_ADDRESS_THRESHOLD = 200

# Primary keys and the foreign keys that reference them. The database enforces none of these.
FOREIGN_KEYS = {
    "sites.site_id": (
        "charts.site_id",
        "project_sites.site_id",
        "site_contacts.site_id",
        "outreaches.primary_site_id",
    ),
    "projects.project_id": (
        "charts.project_id",
        "project_sites.project_id",
        "site_contacts.project_id",
    ),
    "outreaches.outreach_id": (
        "project_sites.outreach_id",
        "outreach_notes.outreach_id",
    ),
    "charts.chart_id": ("chart_imports.chart_id",),
}


def clean_sites(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the sites table and add cleaned `address`, `zip_code` and `zip5` columns."""
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    return sites.withColumns(
        {
            "address": clean_site_address("address1", "address2", rules),
            "zip_code": pad_zip("zip"),
        }
    ).withColumn("zip5", extract_zip5("zip_code"))


def site_address_clean(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's address and ZIP normalized for matching. Missing values become ''."""
    return clean_sites(spark, data_dir, rules).select(
        "site_id", "address", "zip_code", "zip5"
    )


def site_regions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each site's sub-region and owner. `state_listed` is false if the default was used."""
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    return (
        sites.withColumn("listed", lookup_sub_region("state", rules))
        .select(
            "site_id",
            F.coalesce("listed", F.lit(rules.default_sub_region)).alias("sub_region"),
            F.col("listed").isNotNull().alias("state_listed"),
        )
        .withColumn("regional_assignment", regional_owner("sub_region", rules))
    )


def shared_address_outreaches(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find outreaches that share an address so that they can be handled in a single call.

    The oldest outreach at each address is the lead, and its regional owner makes the call.
    """
    ensure_checkpoint_dir(spark)
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    sites = clean_sites(spark, data_dir, rules).filter(F.col("address") != "")

    outreach_sites = outreaches.join(
        sites, F.col("primary_site_id") == F.col("site_id")
    )
    sort_key = F.struct(
        F.col("insert_date").isNull(), "insert_date", "outreach_id", "state"
    )
    # Aggregate and join to avoid a skewed window: one records office can have most outreaches.
    groups = (
        outreach_sites.groupBy("address")
        .agg(F.count("*").alias("group_size"), F.min(sort_key).alias("lead"))
        .filter(F.col("group_size") > 1)
        .select(
            "address",
            "group_size",
            F.col("lead.outreach_id").alias("lead_outreach_id"),
            regional_owner(sub_region_or_default("lead.state", rules), rules).alias(
                "lead_owner"
            ),
        )
        .checkpoint()
    )
    return outreach_sites.join(groups, "address").select("outreach_id", *groups.columns)


def address_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Flag sites whose address, ZIP or state would make matching or region assignment unreliable.

    Writes each site once, under `<output_dir>/sites/verdict=sound` or `verdict=flagged`, and
    returns one row per site and issue. A state conflicts if it differs from its ZIP's majority.
    """
    ensure_checkpoint_dir(spark)
    output_path = f"{output_dir or new_output_dir(spark, 'validation')}/sites"
    is_known_state = lookup_sub_region("state", rules).isNotNull()
    sites = clean_sites(spark, data_dir, rules).withColumn(
        "listed_state", F.when(is_known_state, F.upper(F.rtrim("state")))
    )
    has_zip = ~F.col("zip5").isin("", "00000")

    majority_states = (
        sites.filter(has_zip & F.col("listed_state").isNotNull())
        .groupBy("zip5", "listed_state")
        .agg(F.count("*").alias("votes"))
        .groupBy("zip5")
        .agg(
            F.max_by("listed_state", "votes").alias("majority_state"),
            (2 * F.max("votes") > F.sum("votes")).alias("is_majority"),
        )
        .filter(F.col("is_majority"))
        .select("zip5", "majority_state")
        .checkpoint()
    )
    address = F.col("address")
    checks = {
        "blank_address": address == "",
        "no_number": (address != "") & ~address.rlike("[0-9]"),
        "long_address": F.length(address) >= LONG_ADDRESS_THRESHOLD,
        "no_zip5": ~has_zip,
        "unlisted_state": F.col("listed_state").isNull(),
        "state_conflict": F.col("listed_state") != F.col("majority_state"),
    }
    issues = F.array_compact(
        F.array([F.when(condition, issue) for issue, condition in checks.items()])
    )
    validated = (
        sites.join(majority_states, "zip5", "left")
        .withColumn("issues", issues)
        .withColumn(
            "verdict", F.when(F.size("issues") == 0, "sound").otherwise("flagged")
        )
    )
    (
        validated.write.partitionBy("verdict")
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(output_path)
    )

    expected_state = F.when(F.col("issue") == "state_conflict", F.col("majority_state"))
    return (
        spark.read.schema(validated.schema)
        .parquet(output_path)
        .filter(F.col("verdict") == "flagged")
        .withColumn("issue", F.explode("issues"))
        .select("site_id", "issue", expected_state.alias("expected_state"))
    )


def source_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null and dangling foreign keys that the worklist joins would silently drop or blank.

    Returns one row per foreign key column, including the row count of its most frequent value, and
    writes dangling values to `<output_dir>/quarantine`. Rows are aggregated by value before joining.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_output_dir(spark, "integrity")
    fk_columns = [
        reference for references in FOREIGN_KEYS.values() for reference in references
    ]
    key_values = {}
    for name in [*FOREIGN_KEYS, *fk_columns]:
        table, column = name.split(".")
        rows = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )
        key_values[name] = rows.select(
            F.lit(name).alias("reference"), F.col(column).alias("value")
        )

    fk_counts = [
        reduce(
            DataFrame.unionByName, [key_values[reference] for reference in references]
        )
        .groupBy("reference", "value")
        .agg(F.count("*").alias("rows"))
        .join(
            key_values[primary_key].select("value", F.lit(True).alias("exists")),
            "value",
            "left",
        )
        for primary_key, references in FOREIGN_KEYS.items()
    ]
    # Keep one row per dangling value and aggregate the rest into one row per foreign key column.
    value, rows = F.col("value"), F.col("rows")
    fk_stats = (
        reduce(DataFrame.unionByName, fk_counts)
        .groupBy(
            "reference", F.when(F.col("exists").isNull(), value).alias("dangling_value")
        )
        .agg(
            F.sum(rows).alias("rows"),
            F.sum(F.when(value.isNull(), rows)).alias("null_rows"),
            F.max(F.when(value.isNotNull(), rows)).alias("largest_key_rows"),
        )
        .checkpoint()
    )
    is_dangling = F.col("dangling_value").isNotNull()
    quarantine = fk_stats.filter(is_dangling).select(
        "reference", "dangling_value", "rows"
    )
    quarantine.write.mode("overwrite").parquet(f"{output_dir}/quarantine")

    totals = fk_stats.groupBy("reference").agg(
        F.sum(rows).alias("total_rows"),
        F.sum("null_rows").alias("null_rows"),
        F.sum(F.when(is_dangling, rows)).alias("dangling_rows"),
        F.count("dangling_value").alias("dangling_keys"),
        F.max("largest_key_rows").alias("largest_key_rows"),
    )
    all_references = spark.range(1).select(
        F.explode(F.lit(fk_columns)).alias("reference")
    )
    return all_references.join(totals, "reference", "left").fillna(0)


def chart_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outreaches with invalid stored chart counts, each with its first failed check.

    Staff use these counts to plan calls, but they are denormalized values that aren't kept in sync
    with the charts table.
    """
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    project_sites = spark.read.schema(schemas.PROJECT_SITES_SCHEMA).parquet(
        f"{data_dir}/project_sites.parquet"
    )
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )

    # Grouping by a struct forces a new shuffle for the join, so Spark can split skewed partitions.
    chart_counts = (
        charts.groupBy(F.struct("project_id", "site_id").alias("key"))
        .count()
        .select("key.*", "count")
    )
    # Each chart has one project and one site, so summing over distinct pairs doesn't double count.
    actual_counts = (
        project_sites.distinct()
        .join(chart_counts, ["project_id", "site_id"])
        .groupBy("outreach_id")
        .agg(F.sum("count").alias("actual_charts"))
    )
    total = F.col("total_charts")
    retrieved = F.col("retrieved_charts")
    remaining = F.col("to_go_charts")
    problem = (
        F.when(total.isNull() | retrieved.isNull() | remaining.isNull(), "missing")
        .when(F.least(total, retrieved, remaining) < 0, "negative")
        .when(total - retrieved != remaining, "unbalanced")
        .when(total != F.col("actual_charts"), "stale")
    )
    return (
        outreaches.join(actual_counts, "outreach_id", "left")
        .fillna(0, ["actual_charts"])
        .select(
            "outreach_id",
            problem.alias("problem"),
            total,
            retrieved,
            remaining,
            "actual_charts",
        )
        .filter(F.col("problem").isNotNull())
    )


JOBS = (
    site_address_clean,
    site_regions,
    shared_address_outreaches,
    address_validation,
    source_integrity_audit,
    chart_count_audit,
)
