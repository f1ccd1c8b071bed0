"""Follow-up outputs of a run: manager summaries, and review queues and call sheets for owners."""

import io
import re
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorstep.functions.cleaning import (
    clean_key,
    clean_directory_address,
    pad_zip,
    clean_phone_number,
    regional_owner,
    strip_space,
    sub_region_or_default,
    score_to_tier,
)
from doorstep.functions.comparison import similarity
from doorstep.operators.partitioning import number_rows_within_groups
from doorstep.operators.similarity import best_matches, similar_pairs
from doorstep.plans.directory import directory_prepare, load_snapshot_rows
from doorstep.plans.report import (
    REPORT_COLUMNS,
    find_best_directory_matches,
    explain_matches,
    reconcile_report,
)
from doorstep.plans.sites import clean_sites
from doorstep.plans.worklist import WORKLIST_TABLES, eligible_pairs, worklist_prepare
from doorstep.rules import DEFAULT_RULES, Rules
from doorstep.sources import schemas
from doorstep.sources.snapshots import load_snapshots
from doorstep.sources.storage import (
    arrow_uri,
    ensure_checkpoint_dir,
    new_output_dir,
    publishing,
    replacing,
)
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workbooks import sheet_rows

# `site` identifies a directory row by its key, falling back to `row_ord` if the key is null.
DECISIONS_SCHEMA = """
    outreach_id bigint, site string, site_key string, decision string, run_no bigint,
    row_ord bigint, matched_address string, matched_zip string
"""

WORKBOOK_LIST_SCHEMA = "file_name string, regional_assignment string, rows bigint"

# Maximum number of sheet rows converted to Python objects at a time.
SHEET_BATCH_ROWS = 500

# XML namespaces and content types of the .xlsx format.
OPEN_XML_BASE_URI = "http://schemas.openxmlformats.org"
PACKAGE_BASE_URI = f"{OPEN_XML_BASE_URI}/package/2006"
SHEET_NAMESPACE = f"{OPEN_XML_BASE_URI}/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = f"{OPEN_XML_BASE_URI}/officeDocument/2006/relationships"
SHEET_CONTENT_TYPE_PREFIX = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml"
)
RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Matches characters that XML forbids or normalizes, and text that looks like an _xHHHH_ escape.
XML_ESCAPE_PATTERN = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)


def tier_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate a run by owner, tier and difference type, including unmatched rows.

    Subtotals (by owner and tier, by owner, and by tier) and the grand total have 'ALL' in their
    rolled-up columns. `share` is the group's fraction of the whole worklist.
    """
    worklist = worklist_prepare(spark, data_dir, rules)
    matches = find_best_directory_matches(
        worklist, directory_prepare(spark, data_dir, rules), rules
    )
    unmatched = worklist.join(matches, "address", "left_anti")
    group_cols = ["regional_assignment", "tier", "difference_type"]
    return (
        explain_matches(worklist, matches, rules)
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna("Unmatched", ["tier", "difference_type"])
        .groupingSets(
            [group_cols, group_cols[:2], group_cols[:1], ["tier"], []], *group_cols
        )
        .agg(
            F.count("*").alias("worklist_rows"),
            F.count_distinct("outreach_id").alias("outreaches"),
            F.count_if("zip_match").alias("zip_matches"),
            F.avg("match_score").alias("mean_score"),
        )
        .filter(F.col("worklist_rows") > 0)
        .withColumn("share", F.col("worklist_rows") / worklist.count())
        .fillna("ALL", group_cols)
    )


def _worklist_outreaches(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    """Return one worklist row per outreach, with the earliest due date among its projects."""
    ensure_checkpoint_dir(spark)
    return (
        eligible_pairs(spark, data_dir, rules)
        .groupBy(
            "outreach_id",
            "primary_site_id",
            "insert_date",
            "last_call_date",
            "to_go_charts",
        )
        .agg(F.min("due_date").alias("due_date"))
        .join(
            clean_sites(spark, data_dir, rules),
            F.col("primary_site_id") == F.col("site_id"),
            "left",
        )
        .select(
            "outreach_id",
            "site_id",
            "due_date",
            "last_call_date",
            "to_go_charts",
            F.datediff(F.lit(rules.run_date), "insert_date").alias("age"),
            "address",
            "zip_code",
            "zip5",
            sub_region_or_default("state", rules).alias("sub_region"),
        )
        .checkpoint()
    )


def review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Queue lowest-tier outreaches for manual review by their regional owner.

    Rows are ranked by earliest due date, then by most remaining charts. The queues are written
    in that order to `<output_dir>/queues_MMDDYYYY`, partitioned by owner.
    """
    output_dir = output_dir or new_output_dir(spark, "queues")
    outreaches = _worklist_outreaches(spark, data_dir, rules)
    *_, lowest_tier = rules.tiers
    matches = find_best_directory_matches(
        outreaches, directory_prepare(spark, data_dir, rules), rules
    )
    lowest_tier_matches = matches.filter(
        score_to_tier(F.col("match_score"), rules) == lowest_tier
    )

    match_cols = [
        "address",
        "matched_address",
        "match_score",
        "differences",
        "zip_match",
    ]
    to_review = explain_matches(outreaches, lowest_tier_matches, rules).select(
        "outreach_id",
        regional_owner("sub_region", rules).alias("regional_assignment"),
        "due_date",
        "to_go_charts",
        *match_cols,
    )
    sort_keys = ["due_date", F.desc_nulls_last("to_go_charts"), "outreach_id"]
    queues = number_rows_within_groups(
        to_review, "regional_assignment", sort_keys, "queue_rank"
    ).select(
        "outreach_id",
        "regional_assignment",
        "queue_rank",
        "due_date",
        "to_go_charts",
        *match_cols,
    )
    with replacing(
        spark, f"{output_dir}/queues_{rules.run_date:%m%d%Y}"
    ) as staging_dir:
        sorted_queues = queues.orderBy("regional_assignment", "queue_rank")
        sorted_queues.write.partitionBy("regional_assignment").parquet(staging_dir)
    return queues


def review_decisions_apply(
    spark: SparkSession,
    data_dir: str,
    decisions: DataFrame,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Apply review decisions: link accepted matches and propose the next best for rejected ones.

    `decisions` has an `outreach_id`, the `row_ord` of a directory row and a `decision`, 'accept' or
    'reject'. Invalid rows are ignored. A decision applies to all directory rows with the same key.
    It overwrites a decision from an earlier run; within a run, a rejection takes precedence. An
    accepted row becomes the current match even if it was not the proposed one. If several are
    accepted, rows with a key take precedence, then the most recently accepted.

    Decisions are upserted into `<output_dir>/decisions`. The resulting links are written to
    `accepted_links` and the matches awaiting review to `next_queue`, which is the initial queue
    if there are no decisions. Returns each outreach of `review_queue` with its current match and
    its `outcome`: 'linked', 'pending', 'reproposed' or 'exhausted'.
    """
    output_dir = output_dir or new_output_dir(spark, "review")
    table = VersionedTable(
        spark, f"{output_dir}/decisions", ["outreach_id", "site"], DECISIONS_SCHEMA
    )
    run_no = int(table.latest_version() or 0) + 1
    raw_directory = spark.read.schema(schemas.SITE_DIRECTORY_SCHEMA).parquet(
        f"{data_dir}/site_directory.parquet"
    )
    outreaches = _worklist_outreaches(spark, data_dir, rules)
    site_identifier = F.coalesce(
        F.concat(F.lit("key:"), "site_key"), F.concat(F.lit("row:"), "row_ord")
    )
    directory = (
        directory_prepare(spark, data_dir, rules)
        .withColumn("site", site_identifier)
        .checkpoint()
    )

    directory_lookup = raw_directory.select(
        "row_ord",
        clean_key("site_key").alias("site_key"),
        clean_directory_address("address1", "address2").alias("matched_address"),
        pad_zip(strip_space("zip")).alias("matched_zip"),
    )
    new_decisions = (
        decisions.select(F.col("outreach_id").cast("long"), "row_ord", "decision")
        .filter(
            F.col("outreach_id").isNotNull()
            & F.col("decision").isin("accept", "reject")
        )
        .join(directory_lookup, "row_ord")
        .groupBy("outreach_id", site_identifier.alias("site"), "site_key")
        .agg(
            F.max("decision").alias("decision"),
            F.min(F.struct("row_ord", "matched_address", "matched_zip")).alias("row"),
        )
        .select("*", "row.*", F.lit(run_no).alias("run_no"))
    )
    table.upsert(new_decisions, f"{run_no:09d}")
    all_decisions = table.read()
    rejected = all_decisions.filter(F.col("decision") == "reject").select(
        "outreach_id", "site"
    )
    precedence = F.struct(F.col("site_key").isNotNull(), "run_no", "site")
    accepted = (
        all_decisions.filter(F.col("decision") == "accept")
        .groupBy("outreach_id")
        .agg(F.max_by(F.struct("*"), precedence).alias("row"))
        .select("row.*")
        .checkpoint()
    )
    rejection_counts = rejected.groupBy("outreach_id").agg(
        F.count("*").alias("rejections")
    )

    # An outreach with n rejections needs only the top n + 1 candidate sites for its address.
    max_rank = (rejection_counts.agg(F.max("rejections")).first()[0] or 0) + 1
    match_cols = [
        "row_ord",
        "site_key",
        "matched_address",
        "matched_zip",
        "match_score",
    ]
    sort_key = F.struct(-F.col("match_score"), "row_ord")
    first_rows = (
        directory.groupBy(F.col("address").alias("matched_address"), "site", "site_key")
        .agg(
            F.min("row_ord").alias("row_ord"),
            F.min_by("zip_code", "row_ord").alias("matched_zip"),
        )
        .withColumn(
            "rank",
            F.rank().over(Window.partitionBy("matched_address").orderBy("row_ord")),
        )
        .filter(F.col("rank") <= max_rank)
    )
    candidates = (
        similar_pairs(outreaches, directory, rules.cutoff)
        .join(first_rows, "matched_address")
        .groupBy("address", "site")
        .agg(F.min_by(F.struct(*match_cols), sort_key).alias("row"))
        .select("address", "site", "row.*")
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("address").orderBy(sort_key))
        )
        .filter(F.col("rank") <= max_rank)
        .checkpoint()
    )
    *_, lowest_tier = rules.tiers
    needs_review = (F.col("rank") == 1) & (
        score_to_tier(F.col("match_score"), rules) == lowest_tier
    )
    queued = outreaches.join(candidates.filter(needs_review), "address", "left_semi")
    proposed_matches = (
        queued.join(accepted, "outreach_id", "left_anti")
        .join(candidates, "address")
        .join(rejected, ["outreach_id", "site"], "left_anti")
        .groupBy("outreach_id")
        .agg(F.min_by(F.struct(*match_cols), "rank").alias("winner"))
        .select("outreach_id", "winner.*")
    )
    current_matches = (
        queued.join(accepted, "outreach_id")
        .withColumn("match_score", similarity("address", "matched_address"))
        .select("outreach_id", "decision", *match_cols)
        .unionByName(proposed_matches, allowMissingColumns=True)
    )

    is_accepted = F.col("decision") == "accept"
    was_rejected = F.col("rejections") > 0
    outcome = (
        F.when(is_accepted & F.col("site_key").isNotNull(), "linked")
        .when(F.col("row_ord").isNull(), "exhausted")
        .when(F.col("decision") == "reject", "reproposed")
        .otherwise("pending")
    )
    reviewed = (
        queued.join(current_matches, "outreach_id", "left")
        .join(rejection_counts, "outreach_id", "left")
        .withColumn("decision", F.coalesce("decision", F.when(was_rejected, "reject")))
        .withColumn("outcome", outcome)
        .fillna(0, ["match_score"])
        .checkpoint()
    )

    links = accepted.select(
        "outreach_id", F.col("site_key").alias("linked_site_id")
    ).dropna()
    owner = regional_owner("sub_region", rules).alias("regional_assignment")
    next_queue = (
        reviewed.filter(F.col("outcome").isin("pending", "reproposed"))
        .select(
            owner,
            "due_date",
            "to_go_charts",
            "outreach_id",
            "address",
            "zip_code",
            *match_cols,
        )
        .orderBy(
            "regional_assignment", "due_date", F.desc("to_go_charts"), "outreach_id"
        )
    )
    for name, df in ("accepted_links", links), ("next_queue", next_queue):
        with replacing(spark, f"{output_dir}/{name}") as staging_dir:
            df.write.parquet(staging_dir)
    return reviewed.select("outreach_id", "decision", "outcome", *match_cols).drop(
        "matched_zip"
    )


def worklist_aging(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the total and matched backlog by sub-region and age band in days."""
    outreaches = _worklist_outreaches(spark, data_dir, rules)
    matches = find_best_directory_matches(
        outreaches, directory_prepare(spark, data_dir, rules), rules
    )

    age = F.col("age")
    is_matched = F.col("match_score").isNotNull()
    age_band = (
        F.when(age.isNull(), "unknown")
        .when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .otherwise("181+")
    )
    remaining_charts = F.coalesce("to_go_charts", F.lit(0))
    return (
        outreaches.join(matches, "address", "left")
        .groupBy("sub_region", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("outreaches"),
            F.count_if(F.col("last_call_date").isNull()).alias("never_called"),
            F.count_if(is_matched).alias("matched"),
            F.sum(remaining_charts).alias("to_go_charts"),
            F.sum(F.when(is_matched, remaining_charts).otherwise(0)).alias(
                "matched_to_go_charts"
            ),
            # The exact median keeps one counter per distinct age, not one value per outreach.
            F.median(age).alias("median_days"),
        )
    )


def call_sheets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group the worklist into one call per matched directory row, across address variants.

    Only outreaches that match within their ZIP are included. The call is assigned to the owner of
    the lead outreach, the one due earliest. `phone` is their sites' most common primary number.
    """
    contacts = spark.read.schema(schemas.SITE_CONTACTS_SCHEMA).parquet(
        f"{data_dir}/site_contacts.parquet"
    )
    outreaches = _worklist_outreaches(spark, data_dir, rules).filter(
        F.col("zip5") != ""
    )
    directory = directory_prepare(spark, data_dir, rules).select(
        "zip5", "address", "row_ord", "site_key"
    )
    matches = best_matches(outreaches, directory, rules.cutoff, within=["zip5"])
    matched_outreaches = outreaches.join(matches, ["zip5", "address"])

    primary_phones = (
        contacts.filter(F.rtrim("primary_flag") == "1")
        .select("site_id", clean_phone_number("phone").alias("phone"))
        .dropna()
        .distinct()
    )
    most_common_phones = (
        matched_outreaches.select("row_ord", "site_id")
        .distinct()
        .join(primary_phones, "site_id")
        .groupBy("row_ord", "phone")
        .count()
        .groupBy("row_ord")
        .agg(F.min_by("phone", F.struct(-F.col("count"), "phone")).alias("phone"))
    )
    return (
        matched_outreaches.groupBy("row_ord", "site_key", "matched_address", "zip5")
        .agg(
            F.count("*").alias("outreaches"),
            F.sum(F.greatest("to_go_charts", F.lit(0))).alias("to_go_charts"),
            F.min(F.struct("due_date", "outreach_id", "sub_region")).alias("lead"),
        )
        .join(most_common_phones, "row_ord", "left")
        .withColumns(
            {
                "due_date": F.col("lead.due_date"),
                "lead_outreach_id": F.col("lead.outreach_id"),
                "regional_assignment": regional_owner("lead.sub_region", rules),
            }
        )
        .drop("lead")
    )


def _cell_xml(value: object) -> str:
    """Serialize a cell to XML. Text is an inline string, so a leading = is not a formula."""
    if isinstance(value, str):
        text = XML_ESCAPE_PATTERN.sub(
            lambda match: f"_x{ord(match[0]):04X}_", escape(value)
        )
        return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, bool):
        return f'<c t="b"><v>{value:d}</v></c>'
    return "<c/>" if value is None else f"<c><v>{value!r}</v></c>"


def _write_sheet(
    archive: zipfile.ZipFile, part: str, table: pa.Table, namespaces: str
) -> None:
    """Stream a sheet into the archive in batches, without holding its full XML in memory."""
    entry = zipfile.ZipInfo(part)
    entry.compress_type = zipfile.ZIP_DEFLATED
    # Upper bound on the size, so zipfile can decide up front whether the entry needs ZIP64.
    entry.file_size = 7 * table.nbytes + 80 * table.num_columns * (len(table) + 1)
    with archive.open(entry, "w") as sheet:

        def write_rows(rows: Iterable[Iterable[object]]) -> None:
            for row in rows:
                sheet.write(f"<row>{''.join(map(_cell_xml, row))}</row>".encode())

        sheet.write(f"<worksheet {namespaces}><sheetData>".encode())
        write_rows([table.column_names])
        for batch in table.to_batches(SHEET_BATCH_ROWS):
            write_rows(row.values() for row in batch.to_pylist())
        sheet.write(b"</sheetData></worksheet>")


def _serialize_workbook(sheets: dict[str, pa.Table]) -> bytes:
    """Serialize tables to an .xlsx file with one sheet per table, each with a header row."""

    def build_relationships_xml(rel_type: str, targets: list[str]) -> str:
        body = "".join(
            f'<Relationship Id="r{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="/{target}"/>'
            for rel_id, target in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{PACKAGE_BASE_URI}/relationships">{body}</Relationships>'

    namespaces = f'xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"'
    tables, parts, sheets_xml = {}, {}, ""
    content_types = (
        f'<Default Extension="rels" ContentType="{RELATIONSHIPS_CONTENT_TYPE}"/>'
    )
    content_types += f'<Override PartName="/xl/workbook.xml" ContentType="{SHEET_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
    for sheet_id, (name, table) in enumerate(sheets.items(), 1):
        part = f"xl/worksheets/sheet{sheet_id}.xml"
        tables[part] = table
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        content_types += f'<Override PartName="/{part}" ContentType="{SHEET_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
    parts["xl/_rels/workbook.xml.rels"] = build_relationships_xml(
        "worksheet", list(tables)
    )
    parts["_rels/.rels"] = build_relationships_xml(
        "officeDocument", ["xl/workbook.xml"]
    )
    parts["xl/workbook.xml"] = (
        f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>"
    )
    parts["[Content_Types].xml"] = (
        f'<Types xmlns="{PACKAGE_BASE_URI}/content-types">{content_types}</Types>'
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, table in tables.items():
            _write_sheet(archive, part, table, namespaces)
        for part, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(part), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _publish_workbooks(
    report: DataFrame, output_dir: str, rules: Rules, rows_per_workbook: int
) -> str:
    """Atomically publish the workbooks for the run date and return their folder."""
    spark = report.sparkSession
    date_suffix = f"{rules.run_date:%m%d%Y}"
    publish_dir = f"{output_dir}/workbooks_{date_suffix}"
    tiers = list(rules.tiers)
    output_cols = [name for name in report.columns if name not in ("position", "tier")]

    part_no = F.ceil(F.col("place") / rows_per_workbook)
    file_name_col = F.format_string(
        f"matches_{date_suffix}_%s_%d.xlsx",
        F.url_encode("regional_assignment"),
        part_no,
    )
    numbered = number_rows_within_groups(
        report, "regional_assignment", ["position"], "place"
    )
    with_file_name = numbered.withColumn("file_name", file_name_col)

    with publishing(spark, publish_dir) as run_dir:
        uri = arrow_uri(spark, run_dir)

        def write_workbook(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            file_name, owner = key[0].as_py(), key[1].as_py()
            table = table.sort_by("position")
            sheets = {
                tier: table.filter(pc.field("tier") == tier).select(output_cols)
                for tier in tiers
            }
            fs, path = FileSystem.from_uri(uri)
            with fs.open_output_stream(f"{path}/{file_name}") as file:
                file.write(_serialize_workbook(sheets))
            manifest_entry = {
                "file_name": file_name,
                "regional_assignment": owner,
                "rows": len(table),
            }
            return pa.Table.from_pylist([manifest_entry])

        # In a single action, Spark creates the folder and the tasks write their workbooks to it.
        by_file = with_file_name.groupBy("file_name", "regional_assignment")
        by_file.applyInArrow(write_workbook, WORKBOOK_LIST_SCHEMA).write.parquet(
            run_dir
        )
    return run_dir


def report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    rows_per_workbook: int = 50_000,
) -> DataFrame:
    """Run the daily report and also export it as Excel workbooks with one sheet per tier.

    Each owner's rows are split into workbooks of at most `rows_per_workbook` rows, which bounds
    file and task size. They go to a per-run folder under `<output_dir>/workbooks_MMDDYYYY`, whose
    pointer is updated only once all are written. Returns the file manifest, which is stored
    alongside them as Parquet. Executors write the files with deterministic content, so task
    retries are idempotent. Fails before doing any work if the tasks can't write to the output
    file system.
    """
    output_dir = output_dir or new_output_dir(spark, "report")
    arrow_uri(spark, output_dir)
    report = reconcile_report(spark, data_dir, output_dir, rules)
    run_dir = _publish_workbooks(report, output_dir, rules, rows_per_workbook)
    return (
        spark.read.schema(WORKBOOK_LIST_SCHEMA)
        .option("pathGlobFilter", "*.parquet")
        .parquet(run_dir)
    )


def directory_to_excel_report(
    spark: SparkSession,
    data_dir: str,
    directory_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    rows_per_workbook: int = 50_000,
) -> DataFrame:
    """Run the daily pipeline end to end, from the directory workbooks to the Excel report.

    Syncs `<output_dir>/directory` with `directory_dir` as in `snapshot_ingest`, then exports the
    report as in `report_workbooks`. If the current snapshot is missing or invalid, raises
    `MissingInput` and writes no report; it never falls back to an older snapshot.
    Returns the rows read back from the workbooks, with the sheet name as `tier`.
    """
    output_dir = output_dir or new_output_dir(spark, "report")
    arrow_uri(spark, output_dir)
    schemas.check_tables(spark, data_dir, WORKLIST_TABLES)
    current_snapshot = load_snapshots(
        spark, directory_dir, f"{output_dir}/directory", rules
    )

    directory = load_snapshot_rows(spark, f"{output_dir}/directory", [current_snapshot])
    worklist = worklist_prepare(spark, data_dir, rules)
    matches = explain_matches(
        worklist, find_best_directory_matches(worklist, directory, rules), rules
    )
    # Cast IDs to strings so that spreadsheets don't round them.
    outreach_id_str = F.col("outreach_id").cast("string")
    report = matches.withColumn("outreach_id", outreach_id_str).select(*REPORT_COLUMNS)
    run_dir = _publish_workbooks(report, output_dir, rules, rows_per_workbook)

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(run_dir)
    )
    typed_cols = [
        F.coalesce(F.try_element_at("cells", F.lit(col_no)), F.lit(""))
        .cast(dtype)
        .alias(name)
        for col_no, (name, dtype) in enumerate(
            report.drop("position", "tier").dtypes, 1
        )
    ]
    return (
        sheet_rows(files)
        .filter(F.col("row_no") > 1)
        .select(*typed_cols, F.col("sheet").alias("tier"))
    )


JOBS = (
    tier_summary,
    review_queue,
    review_decisions_apply,
    worklist_aging,
    call_sheets,
    report_workbooks,
    directory_to_excel_report,
)
