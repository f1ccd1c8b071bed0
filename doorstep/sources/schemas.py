"""Declared schemas of the input tables. Each table is stored at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A practice's address, as manually entered.
SITES_SCHEMA = """
    site_id bigint, site_name string, address1 string, address2 string, city string,
    state string, zip string, site_clean_id string
"""

# A chart retrieval effort. linked_site_id is the directory key entered by staff, if any.
OUTREACHES_SCHEMA = """
    outreach_id bigint, status string, team string, schedule_date date,
    insert_date timestamp_ntz, primary_site_id bigint, linked_site_id string,
    retrieval_method bigint, pnp_code bigint, emr_system bigint, total_charts bigint,
    retrieved_charts bigint, to_go_charts bigint, last_call_date timestamp_ntz
"""

# A campaign of chart requests.
PROJECTS_SCHEMA = "project_id bigint, project_type bigint, audit_type bigint, due_date date, wave string"

# Label lookup for all coded columns; a code is unique only within its list_type.
CODE_LIST_SCHEMA = "list_type string, code bigint, label string"

# Maps a project and site to the assigned outreach.
PROJECT_SITES_SCHEMA = "project_id bigint, site_id bigint, outreach_id bigint"

SITE_CONTACTS_SCHEMA = (
    "site_id bigint, project_id bigint, primary_flag string, phone string"
)

CHARTS_SCHEMA = (
    "chart_id bigint, project_id bigint, site_id bigint, requested_at timestamp_ntz"
)

# Imports of a chart request into its project; a chart has zero or more.
CHART_IMPORTS_SCHEMA = "chart_id bigint, imported_at timestamp_ntz"

OUTREACH_NOTES_SCHEMA = """
    note_id bigint, outreach_id bigint, note_type string, created_at timestamp_ntz,
    note_text string
"""

# The two sheets of each directory file. row_ord is unique and increases in sheet row order.
SITE_DIRECTORY_SCHEMA = """
    row_ord bigint, file_name string, site_key string, site_name string, address1 string,
    address2 string, city string, state string, zip string
"""
HANDLING_CODES_SCHEMA = """
    row_ord bigint, file_name string, site_key string, rdo string, vpo string, rmo string,
    smp string, handling_code string
"""

# Hand-labelled address components for some sites. Optional, unlike the tables in `TABLE_SCHEMAS`.
ADDRESS_LABELS_SCHEMA = (
    "site_id bigint, house_number string, street string, unit string, remarks string"
)

TABLE_SCHEMAS = {
    "sites": SITES_SCHEMA,
    "outreaches": OUTREACHES_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "code_list": CODE_LIST_SCHEMA,
    "project_sites": PROJECT_SITES_SCHEMA,
    "site_contacts": SITE_CONTACTS_SCHEMA,
    "charts": CHARTS_SCHEMA,
    "chart_imports": CHART_IMPORTS_SCHEMA,
    "outreach_notes": OUTREACH_NOTES_SCHEMA,
    "site_directory": SITE_DIRECTORY_SCHEMA,
    "handling_codes": HANDLING_CODES_SCHEMA,
}


class MissingInput(Exception):
    """Raised when a required table, column, file or directory snapshot is missing."""


def check_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Validate input tables, raising a single error that lists every missing table and column.

    Reading with a declared schema fills missing columns with nulls. Malformed input would then
    produce a plausible but empty report, so jobs that publish output validate the files first.
    """

    def get_validation_error(name: str) -> str | None:
        try:
            file_columns = spark.read.parquet(f"{data_dir}/{name}.parquet").columns
        except AnalysisException as error:
            return f"table {name} can't be read ({error.getCondition()})"
        actual = {column.lower() for column in file_columns}
        expected = [field.split()[0] for field in TABLE_SCHEMAS[name].split(",")]
        missing = [column for column in expected if column not in actual]
        return f"table {name} lacks {', '.join(missing)}" if missing else None

    # Run the checks concurrently: each mostly waits on a file listing and a small Spark job.
    with ThreadPoolExecutor() as pool:
        errors = [
            message
            for message in pool.map(get_validation_error, table_names)
            if message
        ]
    if errors:
        raise MissingInput(f"in {data_dir}: {'; '.join(errors)}")
