"""Small input tables of dirty test data. All content, including the corrupted text, is synthetic.

Streets and ZIPs are deliberately low-cardinality, to give many near matches, ties and duplicate keys.
"""

import io
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

SNAPSHOTS = [
    "directory_2023-11.xlsx",
    "directory_2023-12.xlsx",
    "directory_2024-01 [v2].xlsx",
]
NON_SNAPSHOT_FILES = ["draft of directory_2024-02.xlsx", "directory_2024-03.XLSX"]

CODE_LISTS = {
    "ProjectType": [
        "Review",
        "audit",
        "REVIEW",
        "Digital Direct Pilot",
        "Risk digital direct ",
        None,
    ],
    "AuditType": ["HEDIS", "Medicare Risk", "aca ", "RADV", " ACA", None],
    "RetrievalMethod": [
        "Fax",
        "Non-HIH",
        "Vendor Referral",
        "VENDOR ",
        "hih east",
        None,
    ],
    "PNPCode": ["PNP001", "PNP002", " PNP007", "pnp007 ", "PNP051", None],
    "EMRSystem": ["Paper", None],
}

STREETS = [
    "Main Street",
    "North Harbor Road",
    "Philip Avenue",
    "Peña Boulevard",
    "19th Street",
]
ADDRESS2_VALUES = [None, None, None, "", "Suite 4", "Ste. 410", "#12", "Rear"]
ZIPS = ["02134", "2134", "02134-1234", "60601", "60601", "60602", "９０２１０", "90210"]
MALFORMED_ZIPS = [
    None,
    "",
    "99",
    "00000",
    "2134.0",
    "021341234",
    " 2134",
    "MA02134",
    "n/a",
    "501\n",
]
STATES = ["MA", "MA", "IL", "il ", "CA", " CA", "PR", "NY", "ZZ", None]
NAMES = [
    "Oak Clinic",
    "OAK CLINIC, P.C. ",
    "Oak Clinics",
    "Elm Imaging",
    "Élan Care",
    "",
    None,
]
CITIES = ["Boston", "boston ", "Bostn", "Chicago", "", None]
DIRECTIONS = "ask at the desk, second door past the lifts, ring twice at the gate, "


def add_typing_variations(text: str, rng: random.Random) -> str:
    """Return the text with random typos, abbreviations, and case or whitespace changes."""
    for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
        pos = rng.randrange(len(text))
        noise = rng.choice(
            ["", "", "a", "7", " ", ".", "\t", "\u00a0", "２", "🏥", '"', "\\", "\r\n"]
        )
        text = text[:pos] + noise + text[pos + rng.choice([0, 1]) :]
    if rng.random() < 0.3:
        text = (
            text.replace("Street", "St").replace("Road", "Rd.").replace("Avenue", "Ave")
        )
    return rng.choice([text, text, text.upper(), f"\u00a0{text}\x1f", f"{text}\r"])


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, in the column order of its schema."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def random_timestamp() -> datetime:
        return datetime(2024, 1, 17) - timedelta(
            days=choice([1, 3, 32, 33, 92, 182, 183]), seconds=rng.randrange(86400)
        )

    def random_code() -> int | None:
        return choice([1, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 99, None])

    addresses = [
        (
            f"{choice([12, 120, 123, 124, 1200, 8765, 45])} {choice(STREETS)}",
            choice(ADDRESS2_VALUES),
            choice(ZIPS),
        )
        for _ in range(50)
    ]
    addresses += [
        ("9 Elm Way", DIRECTIONS * 4, "60601"),
        ("x", None, "60601"),
        ("PO Box 7", None, ""),
    ]

    directory_rows, handling_rows = [], []
    for file_name in SNAPSHOTS + NON_SNAPSHOT_FILES:
        address_ids = rng.sample(range(8, len(addresses)), 40) + [
            choice(range(8, 20)) for _ in range(12)
        ]
        for address_id in address_ids + [50, 51]:
            line1, line2, zip_text = addresses[address_id]
            site_key = choice(
                [str(address_id)] * 12
                + [f" {address_id}\t", f"0{address_id}", f"k{address_id}", " ", None]
            )
            line1 = choice(
                [line1] * 8
                + [line1.upper(), add_typing_variations(line1 + "  ", rng), " ", None]
            )
            zip_text = choice([zip_text] * 8 + [choice(MALFORMED_ZIPS)])
            row = (
                file_name,
                site_key,
                choice(NAMES),
                line1,
                line2,
                choice(CITIES),
                choice(STATES),
                zip_text,
            )
            directory_rows.append((len(directory_rows) * 3 - 50, *row))
        for _ in range(70):
            address_id = rng.randrange(len(addresses))
            site_key = choice(
                [str(address_id)] * 6
                + [
                    f"\u00a0{address_id}",
                    f"00{address_id}",
                    f"K{address_id}",
                    "9" * 19,
                    "",
                    None,
                ]
            )
            handling_code = choice(
                ["SH02"] * 4 + ["SH07", "SH01,SH09", "sh07", " SH02", "", None]
            )
            handling_rows.append(
                (
                    len(handling_rows) * 2,
                    file_name,
                    site_key,
                    maybe_null("R"),
                    "V",
                    "",
                    " S",
                    handling_code,
                )
            )
    handling_rows.append(
        (-1, "directory_9999.xlsx", "8", None, None, None, None, "SH07")
    )

    sites, address_id_by_site = [], {}
    for site_id in rng.sample(range(-5, 400), 170):
        address_id_by_site[site_id] = address_id = choice(
            [10, choice([50, 51, 52]), *rng.sample(range(50), 6)]
        )
        line1, line2, zip_text = addresses[address_id]
        line1 = choice(
            [line1, *[add_typing_variations(line1 + "  ", rng).strip(" ")] * 3]
        )
        line1, line2 = choice(
            [(line1, line2)] * 16
            + [(line2, line1), (None, None), (" ", "\t"), ("Unknown", None)]
        )
        zip_text = choice([zip_text] * 5 + [choice(ZIPS), choice(MALFORMED_ZIPS)])
        tag = choice([None, None, None, "", f"C{rng.randrange(25)}"])
        sites.append(
            (
                site_id,
                choice(NAMES),
                line1,
                line2,
                choice(CITIES),
                choice(STATES),
                zip_text,
                tag,
            )
        )
    site_ids = [*address_id_by_site, 999]

    projects = [
        (
            project_id,
            *codes,
            date(2024, 1, day) if day else None,
            choice(["W1", "", None]),
        )
        for project_id, (codes, day) in enumerate(
            [((1, 1), day) for day in (14, 15, 16, 17, 17, 30, None)]
            + [
                ((project_type, 5 - project_type), 20 + project_type)
                for project_type in (1, 2, 3, 4)
            ]
            + [((random_code(), random_code()), 25) for _ in range(6)]
            + [((5, 1), 25), ((6, 1), 25)]
        )
    ]
    project_ids = [*range(len(projects)), 3, 5, 8, 9, 99]

    outreaches = []
    project_sites = []
    contacts = []
    notes = []
    for outreach_id in rng.sample(range(1, 2000), 800):
        site_id = maybe_null(choice(site_ids))
        site_key = str(address_id_by_site.get(site_id, 8))
        linked_key = choice(
            [None] * 4
            + [site_key] * 7
            + [f"{site_key} ", f" {site_key}", f"k{site_key}", "12", "", "7.0"]
        )
        linked_key = None if site_id and site_id % 3 else linked_key
        status = choice(
            ["Unscheduled"] * 5
            + ["PNP Released", "ESCALATED ", " Escalated", "Scheduled", None]
        )
        total = choice([0, 1, 2, 3])
        counts = choice(
            [(total, 0, total)] * 4
            + [(total, 1, 7), (1, 2, -1), (None, 0, None), (5, 2**63 - 1, 5)]
        )
        team = choice(['A, "B"', "\\N", "null", " ", "", "#1", "a\rb", None])
        dates = (choice([None, date(2024, 2, 1)]), maybe_null(random_timestamp()))
        codes = (random_code(), choice([None, None, random_code()]), random_code())
        outreaches.append(
            (
                outreach_id,
                status,
                team,
                *dates,
                site_id,
                linked_key,
                *codes,
                *counts,
                maybe_null(random_timestamp()),
            )
        )
        for project_id in [choice(project_ids) for _ in range(3)]:
            project_sites.append(
                (
                    project_id,
                    choice([site_id or 999, choice(site_ids)]),
                    maybe_null(outreach_id),
                )
            )
            for _ in range(choice([0, 0, 1, 2]) if site_id else 0):
                site_phone = f"555-01{site_id % 100:02}-{choice([site_id, site_id, site_id + 1000]) % 1003:04}"
                shared_phone = f"(555) 020-{site_id // 3 + choice([0, 1]):04} x9"
                phone = choice(
                    [site_phone] * 8
                    + [shared_phone, "000-000-0000", "555-0100", "", None]
                )
                contacts.append(
                    (
                        site_id,
                        maybe_null(project_id),
                        choice(["1", "1", "1 ", " 1", "Y", None]),
                        phone,
                    )
                )
        for _ in range(choice([0, 1, 2, 3, 3, 3])):
            note_type = choice(["200", "200", "201", "114", "115 ", " 116", None])
            notes.append(
                (
                    len(notes),
                    maybe_null(outreach_id),
                    note_type,
                    maybe_null(random_timestamp()),
                    "called",
                )
            )
    project_sites += [(3, site_ids[0], 5000), *project_sites[:20]]
    notes += [(-1, 5000, "200", None, None), *notes[:40]]

    charts, imports = [], [(-1, random_timestamp())]
    for chart_id in range(5000):
        project_id, site_id, _ = choice(
            [project_sites[0], choice(project_sites), choice(project_sites)]
        )
        requested_at = random_timestamp() + timedelta(microseconds=choice([0, 700_000]))
        charts.append(
            (
                chart_id,
                maybe_null(project_id),
                maybe_null(site_id),
                maybe_null(requested_at),
            )
        )
        for _ in range(choice([0, 1, 1, 1, 2, 3])):
            lag = timedelta(
                seconds=choice([-1, -0.5, 0, 59.9, 86_400, 604_800, 604_800.5])
            )
            imports.append((chart_id, maybe_null(requested_at + lag)))

    # Requested during the US daylight saving time gap and imported exactly one week later.
    charts.append((5000, 3, 999, datetime(2023, 3, 12, 2, 30)))
    imports.append((5000, datetime(2023, 3, 19, 2, 30)))

    rng.shuffle(directory_rows)
    rng.shuffle(handling_rows)
    return {
        "sites": sites,
        "outreaches": outreaches,
        "projects": projects,
        "code_list": [
            (list_type, code_no, label)
            for list_type, labels in CODE_LISTS.items()
            for code_no, label in enumerate(labels, 1)
        ],
        "project_sites": project_sites,
        "site_contacts": contacts,
        "charts": charts,
        "chart_imports": imports,
        "outreach_notes": notes,
        "site_directory": directory_rows,
        "handling_codes": handling_rows,
    }


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the table's schema; short rows are padded with nulls."""
    fields = [field.split() for field in schemas.TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a directory and return its path; omitted tables are empty."""
    for table_name in schemas.TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def build_workbook(
    sheets: dict[str, dict[int, dict[int, str | int]]], shared: bool = True
) -> bytes:
    """Build an .xlsx file from the given sheets, each as row number -> column number -> value."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings = []

    def render_cell(row_no: int, col_no: int, value: str | int) -> str:
        first, last = divmod(col_no - 1, 26)
        cell_ref = f"{chr(64 + first) if first else ''}{chr(65 + last)}{row_no}"
        if isinstance(value, int):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        control_escapes = {"\r": "_x000D_", "\x1f": "_x001F_"}
        segments = [
            escape(segment, control_escapes) for segment in (value[:3], value[3:])
        ]
        runs = "".join(
            f'<r><t xml:space="preserve">{segment}</t></r>' for segment in segments
        )
        text = (
            f"{runs}<rPh><t>reading aid</t></rPh>"
            if row_no % 2
            else f"<t>{''.join(segments)}</t>"
        )
        if not shared:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_relationships(*relationships: tuple[str, str]) -> str:
        body = "".join(
            f'<Relationship Id="r{index}" Type="{rel_namespace}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(relationships)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{body}</Relationships>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        relationships = []
        for index, rows in enumerate(sheets.values()):
            body = "".join(
                f'<row r="{row_no}">{"".join(render_cell(row_no, *item) for item in cells.items())}</row>'
                for row_no, cells in rows.items()
            )
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            archive.writestr(
                f"xl/{sheet_path}",
                f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>",
            )
            relationships.append(
                ("worksheet", f"/xl/{sheet_path}" if index else sheet_path)
            )
        if shared:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
            )
            relationships.append(("sharedStrings", "sharedStrings.xml"))
        sheets_xml = "".join(
            f'<sheet name="{name}" r:id="r{index}"/>'
            for index, name in enumerate(sheets)
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rel_namespace}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", render_relationships(*relationships)
        )
        archive.writestr(
            "_rels/.rels", render_relationships(("officeDocument", "xl/workbook.xml"))
        )
    return buffer.getvalue()
