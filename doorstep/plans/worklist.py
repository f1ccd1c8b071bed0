"""Build the worklist of open, eligible outreaches that are not linked to the directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.cleaning import (
    pad_zip,
    regional_owner,
    strip_space,
    sub_region_or_default,
)
from doorstep.operators.bloom import apply_bloom_filter
from doorstep.operators.partitioning import number_rows
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.storage import (
    LOSSLESS_CSV_READ,
    LOSSLESS_CSV_WRITE,
    ensure_checkpoint_dir,
    new_output_dir,
    replacing,
    materialize_to_storage,
    get_size_in_bytes,
)

# Maps each coded column of projects and outreaches to its list_type in the code_list table.
CODED_COLUMNS = {
    "project_type": "ProjectType",
    "audit_type": "AuditType",
    "retrieval_method": "RetrievalMethod",
    "pnp_code": "PNPCode",
    "emr_system": "EMRSystem",
}

WORKLIST_TABLES = (
    "project_sites",
    "outreaches",
    "projects",
    "charts",
    "chart_imports",
    "outreach_notes",
    "code_list",
    "sites",
    "site_contacts",
)

# Below this size, shuffling a table is faster than building a Bloom filter.
PREFILTER_MIN_BYTES = 64_000_000

# The worklist columns used by reports, plus those that can vary between rows of one outreach.
BRIEF_COLUMNS = (
    "outreach_id",
    "address",
    "zip",
    "sub_region",
    "project_type",
    "due_date",
    "wave",
    "phone",
)


def load_code_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return a lookup table per coded column, with the columns `<name>` and `<name>_label`."""
    codes = spark.read.schema(schemas.CODE_LIST_SCHEMA).parquet(
        f"{data_dir}/code_list.parquet"
    )
    return {
        name: codes.filter(F.col("list_type") == list_type).select(
            F.col("code").alias(name), F.col("label").alias(f"{name}_label")
        )
        for name, list_type in CODED_COLUMNS.items()
    }


def eligibility_checks(rules: Rules) -> dict[str, Column]:
    """Return the eligibility predicates for projects, outreaches and notes. Null means failure.

    String comparisons ignore case and trailing spaces, matching the operational database.
    """

    def matches_any(column: str, values: list[str]) -> Column:
        return F.lower(F.rtrim(column)).isin(
            [value.rstrip(" ").lower() for value in values]
        )

    method = F.lower("retrieval_method_label")
    project_type = F.lower(F.rtrim("project_type_label"))
    return {
        "due": F.datediff("due_date", F.lit(rules.run_date)) >= rules.min_days_left,
        "unlinked": F.col("linked_site_id").isNull(),
        "open": matches_any("status", rules.open_statuses),
        "method": ~matches_any("retrieval_method_label", rules.denied_methods)
        & ~method.startswith(rules.denied_method_prefix.lower()),
        "audit_type": matches_any("audit_type_label", rules.audit_types),
        "project_type": ~project_type.endswith(rules.denied_project_suffix.lower()),
        "note": F.col("note_type").isNotNull()
        & ~matches_any("note_type", rules.ignored_note_types),
        "not_held": F.coalesce(
            ~matches_any("pnp_code_label", rules.denied_pnp_codes), F.lit(True)
        ),
    }


def eligible_pairs(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per eligible (outreach, project) pair, with the columns and labels of both.

    Charts, imports and notes are by far the largest tables and are only needed for existence
    checks. They are deduplicated by key and semi-joined, so a site with a million charts
    contributes one row. Imports and notes for completed work accumulate over the years, so Bloom
    filters built from active charts and open outreaches prune them before the shuffles.
    """
    project_sites = spark.read.schema(schemas.PROJECT_SITES_SCHEMA).parquet(
        f"{data_dir}/project_sites.parquet"
    )
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    projects = spark.read.schema(schemas.PROJECTS_SCHEMA).parquet(
        f"{data_dir}/projects.parquet"
    )
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    imports = spark.read.schema(schemas.CHART_IMPORTS_SCHEMA).parquet(
        f"{data_dir}/chart_imports.parquet"
    )
    notes = spark.read.schema(schemas.OUTREACH_NOTES_SCHEMA).parquet(
        f"{data_dir}/outreach_notes.parquet"
    )
    lookups = load_code_lookups(spark, data_dir)
    checks = eligibility_checks(rules)

    active_projects = (
        projects.filter(checks["due"])
        .join(
            lookups["audit_type"].filter(checks["audit_type"]),
            "audit_type",
            "left_semi",
        )
        .join(lookups["project_type"].filter(checks["project_type"]), "project_type")
    )
    active_charts = charts.join(active_projects, "project_id", "left_semi")
    open_outreaches = outreaches.filter(checks["unlinked"] & checks["open"])
    if (
        get_size_in_bytes(spark, f"{data_dir}/chart_imports.parquet")
        >= PREFILTER_MIN_BYTES
    ):
        active_charts = materialize_to_storage(
            active_charts.select("chart_id", "project_id", "site_id"), "charts"
        )
        imports = apply_bloom_filter(imports, active_charts, "chart_id")
    if (
        get_size_in_bytes(spark, f"{data_dir}/outreach_notes.parquet")
        >= PREFILTER_MIN_BYTES
    ):
        notes = apply_bloom_filter(notes, open_outreaches, "outreach_id")

    outreaches_with_notes = (
        notes.filter(checks["note"]).select("outreach_id").distinct()
    )
    eligible_outreaches = (
        open_outreaches.join(lookups["retrieval_method"], "retrieval_method")
        .join(lookups["pnp_code"], "pnp_code", "left")
        .filter(checks["method"] & checks["not_held"])
        .join(outreaches_with_notes, "outreach_id", "left_semi")
    )
    # Wrapping the key in a struct forces a new shuffle for the join below. Spark doesn't apply
    # skew-join optimization to a join that reuses an aggregate's shuffle.
    sites_with_imports = (
        active_charts.join(
            imports.select("chart_id").distinct(), "chart_id", "left_semi"
        )
        .select(F.struct("project_id", "site_id").alias("key"))
        .distinct()
        .select("key.*")
    )
    return (
        project_sites.join(active_projects, "project_id", "left_semi")
        .join(sites_with_imports, ["project_id", "site_id"], "left_semi")
        .select("outreach_id", "project_id")
        .distinct()
        .join(eligible_outreaches, "outreach_id")
        .join(active_projects, "project_id")
    )


def eligible_outreach(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the (outreach, project) pairs that pass all ten rules in `eligibility_funnel`."""
    return eligible_pairs(spark, data_dir, rules).select("outreach_id", "project_id")


def eligibility_funnel(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the (outreach, project) pairs that each rule excludes from the worklist.

    The rules are: (1) the outreach and project exist; (2) one of their charts was imported; (3) the
    project is not due too soon; (4) the outreach is unlinked and (5) open; (6) its retrieval
    method, (7) the audit type and (8) the project type are allowed; (9) it has a note of a
    qualifying type; (10) it has no denied hold (PNP) code.

    `reached` and `dropped` apply the rules in that order. `failed` evaluates each rule
    independently, and `failed_alone` counts the pairs that fail only that rule. Pairs that fail
    rule 1 are not evaluated against the remaining rules.
    """
    project_sites = spark.read.schema(schemas.PROJECT_SITES_SCHEMA).parquet(
        f"{data_dir}/project_sites.parquet"
    )
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    projects = spark.read.schema(schemas.PROJECTS_SCHEMA).parquet(
        f"{data_dir}/projects.parquet"
    )
    charts = spark.read.schema(schemas.CHARTS_SCHEMA).parquet(
        f"{data_dir}/charts.parquet"
    )
    imports = spark.read.schema(schemas.CHART_IMPORTS_SCHEMA).parquet(
        f"{data_dir}/chart_imports.parquet"
    )
    notes = spark.read.schema(schemas.OUTREACH_NOTES_SCHEMA).parquet(
        f"{data_dir}/outreach_notes.parquet"
    )
    lookups = load_code_lookups(spark, data_dir)
    checks = eligibility_checks(rules)

    sites_with_imports = (
        charts.join(imports.select("chart_id").distinct(), "chart_id", "left_semi")
        .select(F.struct("project_id", "site_id").alias("key"))
        .distinct()
        .select("key.*", F.lit(True).alias("has_import"))
    )
    note_flags = notes.groupBy("outreach_id").agg(
        F.bool_or(checks["note"]).alias("has_note")
    )
    labelled_outreaches = (
        outreaches.join(lookups["retrieval_method"], "retrieval_method", "left")
        .join(lookups["pnp_code"], "pnp_code", "left")
        .join(note_flags, "outreach_id", "left")
        .withColumn("outreach_exists", F.lit(True))
    )
    pairs = (
        project_sites.filter(F.col("outreach_id").isNotNull())
        .join(sites_with_imports, ["project_id", "site_id"], "left")
        .groupBy("outreach_id", "project_id")
        .agg(F.bool_or("has_import").alias("has_import"))
        .join(labelled_outreaches, "outreach_id", "left")
        .join(projects.withColumn("project_exists", F.lit(True)), "project_id", "left")
        .join(lookups["project_type"], "project_type", "left")
        .join(lookups["audit_type"], "audit_type", "left")
    )

    remaining_checks = [
        F.col("has_import"),
        checks["due"],
        checks["unlinked"],
        checks["open"],
        checks["method"],
        checks["audit_type"],
        checks["project_type"],
        F.col("has_note"),
        checks["not_held"],
    ]
    remaining_failures = [
        F.when(~check.eqNullSafe(True), rule_no)
        for rule_no, check in enumerate(remaining_checks, 2)
    ]
    failures = F.when(
        F.col("outreach_exists") & F.col("project_exists"),
        F.array_compact(F.array(remaining_failures)),
    ).otherwise(F.lit([1]))

    # The first aggregation below leaves one row per combination of failed rules, so at most 513.
    rule_no = F.col("rule_no")
    failed_rules = F.col("failures")
    rule_numbers = list(range(1, len(remaining_checks) + 2))
    first_failure = F.array_min(failed_rules)
    metric_conditions = {
        "reached": first_failure.isNull() | (first_failure >= rule_no),
        "dropped": first_failure == rule_no,
        "failed": F.array_contains(failed_rules, rule_no),
        "failed_alone": failed_rules == F.array(rule_no),
    }
    funnel = (
        pairs.groupBy(failures.alias("failures"))
        .agg(F.count("*").alias("pairs"))
        .withColumn("rule_no", F.explode(F.lit(rule_numbers)))
        .groupBy("rule_no")
        .agg(
            *[
                F.sum(F.when(cond, F.col("pairs"))).alias(name)
                for name, cond in metric_conditions.items()
            ]
        )
    )
    all_rules = spark.range(1).select(F.explode(F.lit(rule_numbers)).alias("rule_no"))
    return all_rules.join(funnel, "rule_no", "left").fillna(0)


def outreach_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all five coded columns for every (outreach, project) pair, eligible or not.

    Projects whose type is not in the code list are dropped. Any other unlisted code gets a null
    label and is counted in `unlisted_codes`, which distinguishes it from a null code.
    """
    project_sites = spark.read.schema(schemas.PROJECT_SITES_SCHEMA).parquet(
        f"{data_dir}/project_sites.parquet"
    )
    outreaches = spark.read.schema(schemas.OUTREACHES_SCHEMA).parquet(
        f"{data_dir}/outreaches.parquet"
    )
    projects = spark.read.schema(schemas.PROJECTS_SCHEMA).parquet(
        f"{data_dir}/projects.parquet"
    )
    lookups = load_code_lookups(spark, data_dir)

    decoded = (
        project_sites.select("outreach_id", "project_id")
        .distinct()
        .join(outreaches, "outreach_id")
        .join(projects, "project_id")
        .join(lookups.pop("project_type"), "project_type")
    )
    for name, lookup in lookups.items():
        decoded = decoded.join(
            lookup.withColumn(f"{name}_listed", F.lit(True)), name, "left"
        )
    unlisted_flags = [
        F.col(name).isNotNull() & F.col(f"{name}_listed").isNull() for name in lookups
    ]
    return decoded.select(
        "outreach_id",
        "project_id",
        *[F.col(f"{name}_label").alias(name) for name in CODED_COLUMNS],
        sum(flag.cast("int") for flag in unlisted_flags).alias("unlisted_codes"),
    )


def build_worklist_rows(
    spark: SparkSession,
    data_dir: str,
    pairs: DataFrame,
    rules: Rules,
    brief: bool = False,
) -> DataFrame:
    """Join `eligible_pairs` to their primary site and its phones, formatted as worklist rows.

    With `brief`, return the same rows with only `BRIEF_COLUMNS`. The other columns are functionally
    dependent on the outreach. Spark can't infer that, so it would otherwise read, checkpoint and
    shuffle them just for `distinct`.
    """
    ensure_checkpoint_dir(spark)
    sites = spark.read.schema(schemas.SITES_SCHEMA).parquet(f"{data_dir}/sites.parquet")
    contacts = spark.read.schema(schemas.SITE_CONTACTS_SCHEMA).parquet(
        f"{data_dir}/site_contacts.parquet"
    )

    join_keys = ["site_id", "project_id"]
    primary_contacts = contacts.filter(F.rtrim("primary_flag") == "1")
    primary_phones = primary_contacts.select(
        *join_keys, F.col("phone").alias("number")
    ).distinct()
    link_columns = ["linked_site_id", "sh_code", "rdo", "vpo", "rmo", "smp"]
    enriched = (
        pairs.withColumnRenamed("primary_site_id", "site_id")
        .join(sites, "site_id", "left")
        .select(
            *join_keys,
            F.col("status").alias("org_status"),
            "outreach_id",
            "team",
            F.col("project_type_label").alias("project_type"),
            F.lit("").alias("phone"),
            F.date_format(F.to_date("last_call_date"), "MM/dd/yy").alias("last_call"),
            "total_charts",
            "retrieved_charts",
            "to_go_charts",
            F.date_format("schedule_date", "MM/dd/yy").alias("schedule_date"),
            F.concat_ws(rules.line_separator, "address1", "address2").alias("address"),
            "city",
            "zip",
            sub_region_or_default("state", rules).alias("sub_region"),
            F.col("pnp_code_label").alias("pnp_code"),
            F.col("retrieval_method_label").alias("retrieval_method"),
            F.date_format("due_date", "MM/dd/yy").alias("due_date"),
            *[F.lit("").alias(name) for name in link_columns],
            "wave",
            "site_clean_id",
            F.datediff(F.lit(rules.run_date), "insert_date").alias(
                "days_since_creation"
            ),
        )
        .fillna(
            "", ["schedule_date", "city", "zip", "pnp_code", "wave", "site_clean_id"]
        )
    )
    if brief:
        enriched = enriched.select(*join_keys, *BRIEF_COLUMNS)
    enriched = enriched.checkpoint()

    # Express the left join as an inner join plus an anti join. Spark can split a skewed key on
    # the right side (a site with very many phones) only in an inner join.
    with_phone = enriched.join(primary_phones, join_keys).withColumn(
        "phone", F.col("number")
    )
    phone_keys = (
        primary_contacts.select(F.struct(*join_keys).alias("key"))
        .distinct()
        .select("key.*")
    )
    without_phone = enriched.join(phone_keys, join_keys, "left_anti")
    return (
        with_phone.drop("number")
        .unionByName(without_phone)
        .drop(*join_keys)
        .fillna("", ["phone"])
        .distinct()
    )


def worklist_extract(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the staff-facing worklist: 26 columns, with dates as strings and most nulls blank.

    Rows are deduplicated, so an outreach has multiple rows only if its projects or primary phones
    differ in an output column. `linked_site_id` and the five columns that depend on it are in the
    schema but always blank, since every row is unlinked.
    """
    return build_worklist_rows(
        spark, data_dir, eligible_pairs(spark, data_dir, rules), rules
    )


def number_in_report_order(extract: DataFrame, rules: Rules) -> DataFrame:
    """Number worklist rows by project type and address, ignoring case, and clean them."""
    extract = extract.select(
        "project_type", "address", "outreach_id", "phone", "zip", "sub_region"
    )
    # Sorting by phone doesn't affect the output; it lets one outreach's rows span partitions.
    sort_keys = [F.lower("project_type"), F.lower("address"), "outreach_id", "phone"]
    return number_rows(extract, sort_keys, "position").select(
        "position",
        "outreach_id",
        F.lower(strip_space("address")).alias("address"),
        pad_zip("zip").alias("zip_code"),
        "sub_region",
        regional_owner("sub_region", rules).alias("regional_assignment"),
    )


def worklist_prepare(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Number the worklist in report order, clean it for matching and assign regional owners."""
    pairs = eligible_pairs(spark, data_dir, rules)
    return number_in_report_order(
        build_worklist_rows(spark, data_dir, pairs, rules, brief=True), rules
    )


def extract_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the worklist as CSV to `<output_dir>/worklist_MMDDYYYY`, read it back and return it.

    When the part files are read in name order, rows are sorted by project type and address. A rerun
    replaces the export for its run date only after the new one is fully written.
    """
    schemas.check_tables(spark, data_dir, WORKLIST_TABLES)
    output_dir = output_dir or new_output_dir(spark, "export")
    export_dir = f"{output_dir}/worklist_{rules.run_date:%m%d%Y}"

    extract = worklist_extract(spark, data_dir, rules)
    sorted_extract = extract.orderBy(
        F.lower("project_type"), F.lower("address"), "outreach_id", "phone"
    )
    with replacing(spark, export_dir) as staging_dir:
        sorted_extract.write.options(**LOSSLESS_CSV_WRITE).csv(staging_dir)
    return (
        spark.read.schema(extract.schema).options(**LOSSLESS_CSV_READ).csv(export_dir)
    )


JOBS = (
    eligible_outreach,
    eligibility_funnel,
    outreach_decoded,
    worklist_extract,
    worklist_prepare,
    extract_csv_export,
)
