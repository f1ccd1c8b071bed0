"""Reference DuckDB SQL for the relational jobs, run against views named after the input tables.

These are independent implementations using the default rules. They use plain joins, windows and
DISTINCT and are not optimized for scale. The tests compare the Spark jobs' output against them.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\p{Z}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _clean_key_sql(expr: str) -> str:
    return f"nullif(upper({_strip_sql(expr)}), '')"


def _pad_zip_sql(expr: str) -> str:
    return f"""
        CASE WHEN NOT regexp_full_match({expr}, '0*[1-9][0-9][0-9]+') THEN {expr}
             WHEN length(ltrim({expr}, '0')) < 5 THEN lpad(ltrim({expr}, '0'), 5, '0')
             ELSE ltrim({expr}, '0') END"""


_ZIP5 = r"regexp_extract(zip_code, '(^|[^\pL\pN_])(\p{Nd}{5})($|[^\pL\pN_])', 2)"

# Sites

SITE_ADDRESS_CLEAN = f"""
    SELECT site_id, lower({_strip_sql("concat(address1, address2)")}) AS address,
        {_pad_zip_sql("coalesce(zip, '')")} AS zip_code, {_ZIP5} AS zip5
    FROM sites
"""

SITE_REGIONS = """
    WITH listed AS (
        SELECT name, unnest(string_split(states, ' ')) AS state
        FROM (VALUES
            ('Pacific', 'AK ID NV HI OR WA AZ CA'),
            ('Rockies', 'WY MT NM UT CO TX'),
            ('Bridges & Tunnels', 'CT NJ'),
            ('NY', 'NY'),
            ('Breadbasket', 'KS AR OK MO'),
            ('Upper Midwest', 'SD ND IA NE MN WI IL'),
            ('FL', 'FL'),
            ('The Bayou', 'GU JA AE FT PR AA VI NA MS LA AL'),
            ('The Rust Belt', 'MI IN OH'),
            ('Allegany', 'WV KY TN PA'),
            ('Outer Banks', 'SC NC GA'),
            ('Boston & The Beltway', 'DC VT ME NH RI DE MD MA VA')
        ) regions(name, states)
    )
    SELECT site_id, coalesce(name, 'The Bayou') AS sub_region, name IS NOT NULL AS state_listed,
        'Owner ' || sub_region AS regional_assignment
    FROM sites LEFT JOIN listed ON listed.state = upper(rtrim(sites.state, ' '))
"""

SHARED_ADDRESS_OUTREACHES = f"""
    SELECT outreach_id, address, count(*) OVER (PARTITION BY address) AS group_size,
        first_value(outreach_id) OVER seniority AS lead_outreach_id,
        first_value(regional_assignment) OVER seniority AS lead_owner
    FROM ({SITE_ADDRESS_CLEAN}) JOIN ({SITE_REGIONS}) USING (site_id)
    JOIN outreaches ON primary_site_id = site_id
    WHERE address <> ''
    WINDOW seniority AS (PARTITION BY address ORDER BY insert_date NULLS LAST, outreach_id)
    QUALIFY group_size > 1
"""

ADDRESS_VALIDATION = f"""
    WITH checked AS (
        SELECT site_id, address, zip5, state_listed, upper(rtrim(state, ' ')) AS state
        FROM sites JOIN ({SITE_ADDRESS_CLEAN}) USING (site_id) JOIN ({SITE_REGIONS}) USING (site_id)
    ), voters AS (
        SELECT *, count(*) OVER (PARTITION BY zip5, state) * 2
            > count(*) OVER (PARTITION BY zip5) AS in_majority
        FROM checked WHERE state_listed AND zip5 NOT IN ('', '00000')
    )
    SELECT DISTINCT site.site_id, 'state_conflict' AS issue, other.state AS expected_state
    FROM voters site JOIN voters other USING (zip5)
    WHERE other.in_majority AND other.state <> site.state
    UNION ALL SELECT site_id, 'blank_address', NULL FROM checked WHERE address = ''
    UNION ALL SELECT site_id, 'no_number', NULL FROM checked WHERE address SIMILAR TO '[^0-9]+'
    UNION ALL SELECT site_id, 'long_address', NULL FROM checked WHERE length(address) >= 200
    UNION ALL SELECT site_id, 'no_zip5', NULL FROM checked WHERE zip5 IN ('', '00000')
    UNION ALL SELECT site_id, 'unlisted_state', NULL FROM checked WHERE NOT state_listed
"""

SOURCE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS reference, count(*) AS total_rows,
        count(*) - count(id) AS null_rows,
        count(id) FILTER (dangles) AS dangling_rows,
        count(DISTINCT id) FILTER (dangles) AS dangling_keys,
        coalesce(max(alike), 0) AS largest_key_rows
    FROM (
        SELECT {column} AS id, {column} NOT IN (SELECT {key} FROM {target}) AS dangles,
            count({column}) OVER (PARTITION BY {column}) AS alike
        FROM {table}
    )
    """
    for table, column, target, key in [
        ("charts", "site_id", "sites", "site_id"),
        ("project_sites", "site_id", "sites", "site_id"),
        ("site_contacts", "site_id", "sites", "site_id"),
        ("outreaches", "primary_site_id", "sites", "site_id"),
        ("charts", "project_id", "projects", "project_id"),
        ("project_sites", "project_id", "projects", "project_id"),
        ("site_contacts", "project_id", "projects", "project_id"),
        ("project_sites", "outreach_id", "outreaches", "outreach_id"),
        ("outreach_notes", "outreach_id", "outreaches", "outreach_id"),
        ("chart_imports", "chart_id", "charts", "chart_id"),
    ]
)

CHART_COUNT_AUDIT = """
    SELECT outreach_id,
        CASE WHEN total_charts IS NULL OR retrieved_charts IS NULL OR to_go_charts IS NULL
                THEN 'missing'
            WHEN total_charts < 0 OR retrieved_charts < 0 OR to_go_charts < 0 THEN 'negative'
            WHEN retrieved_charts::HUGEINT + to_go_charts <> total_charts THEN 'unbalanced'
            WHEN total_charts <> count(DISTINCT chart_id) THEN 'stale' END AS problem,
        total_charts, retrieved_charts, to_go_charts, count(DISTINCT chart_id) AS actual_charts
    FROM outreaches
    LEFT JOIN project_sites USING (outreach_id)
    LEFT JOIN charts USING (project_id, site_id)
    GROUP BY outreach_id, total_charts, retrieved_charts, to_go_charts
    HAVING problem IS NOT NULL
"""

# Worklist

_LABEL_JOINS = """
    LEFT JOIN code_list kind ON kind.list_type = 'ProjectType' AND kind.code = project_type
    LEFT JOIN code_list audit ON audit.list_type = 'AuditType' AND audit.code = audit_type
    LEFT JOIN code_list way ON way.list_type = 'RetrievalMethod' AND way.code = retrieval_method
    LEFT JOIN code_list held ON held.list_type = 'PNPCode' AND held.code = pnp_code
    LEFT JOIN code_list software ON software.list_type = 'EMRSystem' AND software.code = emr_system
"""

_FAILED_RULES = f"""
    WITH pairs AS (
        SELECT outreach_id, project_id, count(chart_imports.chart_id) > 0 AS has_import
        FROM project_sites
        LEFT JOIN charts USING (project_id, site_id)
        LEFT JOIN chart_imports ON chart_imports.chart_id = charts.chart_id
        WHERE outreach_id IS NOT NULL
        GROUP BY ALL
    ), tested AS (
        SELECT pairs.outreach_id, pairs.project_id, [
            outreaches.outreach_id IS NOT NULL AND projects.project_id IS NOT NULL,
            has_import,
            due_date >= DATE '2024-01-17',
            linked_site_id IS NULL,
            upper(rtrim(status, ' ')) IN ('UNSCHEDULED', 'PNP RELEASED', 'ESCALATED'),
            upper(way.label) NOT SIMILAR TO 'HIH.*|VENDOR( - (ONSITE|PARTNER|REMOTE))? *',
            upper(audit.label) SIMILAR TO '(MEDICARE RISK|MEDICAID RISK|RADV|HEDIS|ACA) *',
            rtrim(kind.label, ' ') NOT ILIKE '%digital direct',
            pairs.outreach_id IN (
                SELECT outreach_id FROM outreach_notes WHERE note_type NOT SIMILAR TO '11[456] *'
            ),
            upper(coalesce(held.label, '')) NOT SIMILAR TO 'PNP0(07|11|24|26|27|28|39|42|51) *'
        ] AS passed
        FROM pairs
        LEFT JOIN outreaches ON outreaches.outreach_id = pairs.outreach_id
        LEFT JOIN projects ON projects.project_id = pairs.project_id
        {_LABEL_JOINS}
    )
    SELECT outreach_id, project_id,
        if(passed[1], [n FOR n IN range(1, 11) IF passed[n] IS NOT TRUE], [1]) AS failures
    FROM tested
"""

ELIGIBLE_OUTREACH = (
    f"SELECT outreach_id, project_id FROM ({_FAILED_RULES}) WHERE failures = []"
)

ELIGIBILITY_FUNNEL = f"""
    SELECT n::INTEGER AS rule_no,
        count(failures) FILTER (coalesce(failures[1], n) >= n) AS reached,
        count(*) FILTER (failures[1] = n) AS dropped,
        count(*) FILTER (list_contains(failures, n)) AS failed,
        count(*) FILTER (failures = [n]) AS failed_alone
    FROM range(1, 11) rules(n) LEFT JOIN ({_FAILED_RULES}) ON true
    GROUP BY n
"""

OUTREACH_DECODED = f"""
    SELECT DISTINCT outreach_id, project_id, kind.label AS project_type, audit.label AS audit_type,
        way.label AS retrieval_method, held.label AS pnp_code, software.label AS emr_system,
        (list_count([p.audit_type, o.retrieval_method, o.pnp_code, o.emr_system])
            - list_count([audit.code, way.code, held.code, software.code]))::INTEGER
            AS unlisted_codes
    FROM project_sites JOIN outreaches o USING (outreach_id) JOIN projects p USING (project_id)
    {_LABEL_JOINS}
    WHERE kind.code IS NOT NULL
"""

WORKLIST_EXTRACT = f"""
    SELECT DISTINCT status AS org_status, outreach_id, team, kind.label AS project_type,
        coalesce(phone, '') AS phone, strftime(last_call_date, '%m/%d/%y') AS last_call,
        total_charts, retrieved_charts, to_go_charts,
        coalesce(strftime(schedule_date, '%m/%d/%y'), '') AS schedule_date,
        concat(address1, address2) AS address, coalesce(city, '') AS city, coalesce(zip, '') AS zip,
        coalesce(sub_region, 'The Bayou') AS sub_region, coalesce(held.label, '') AS pnp_code,
        way.label AS retrieval_method, strftime(due_date, '%m/%d/%y') AS due_date,
        '' AS linked_site_id, '' AS sh_code, '' AS rdo, '' AS vpo, '' AS rmo, '' AS smp,
        coalesce(wave, '') AS wave, coalesce(site_clean_id, '') AS site_clean_id,
        (DATE '2024-01-15' - insert_date::DATE)::INTEGER AS days_since_creation
    FROM ({ELIGIBLE_OUTREACH}) JOIN outreaches USING (outreach_id) JOIN projects USING (project_id)
    {_LABEL_JOINS}
    LEFT JOIN (FROM sites JOIN ({SITE_REGIONS}) USING (site_id)) place
        ON place.site_id = primary_site_id
    LEFT JOIN site_contacts contact ON contact.site_id = primary_site_id
        AND contact.project_id = projects.project_id AND primary_flag SIMILAR TO '1 *'
"""

WORKLIST_PREPARE = f"""
    SELECT row_number() OVER (ORDER BY lower(project_type), lower(w.address), outreach_id)
            AS position,
        outreach_id, lower({_strip_sql("w.address")}) AS address, {_pad_zip_sql("zip")} AS zip_code,
        sub_region, 'Owner ' || sub_region AS regional_assignment
    FROM ({WORKLIST_EXTRACT}) w
"""

# Directory

_DIRECTORY = f"""
    WITH snapshots AS (
        SELECT file_name, row_number() OVER by_name AS snapshot_no,
            lead(file_name) OVER by_name AS next_file
        FROM (SELECT DISTINCT file_name FROM site_directory WHERE file_name GLOB 'directory_*.xlsx')
        WINDOW by_name AS (ORDER BY file_name)
    ), current_file AS (
        FROM snapshots WHERE next_file IS NULL
    ), codes AS (
        SELECT file_name, row_ord, {_clean_key_sql("site_key")} AS site_key,
            coalesce(handling_code, '') AS code, regexp_matches(code, 'SH07|SH09') AS bars
        FROM handling_codes
    ), listed AS (
        SELECT file_name, row_ord, {_clean_key_sql("site_key")} AS site_key,
            lower(trim(regexp_replace(concat(address1, ' ', address2), '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' '))
                AS address,
            {_pad_zip_sql(_strip_sql("zip"))} AS zip_code
        FROM site_directory
    ), coded AS (
        SELECT listed.*, coalesce(code, '') AS shcode, bars IS TRUE AS barred
        FROM listed LEFT JOIN codes USING (file_name, site_key)
        QUALIFY row_number() OVER (PARTITION BY listed.row_ord ORDER BY codes.row_ord DESC) = 1
    ), entries AS (
        FROM coded JOIN snapshots USING (file_name)
        WHERE site_key IS NOT NULL
        QUALIFY row_ord = max(row_ord) OVER (PARTITION BY file_name, site_key)
    )
"""

DIRECTORY_PREPARE = f"""{_DIRECTORY}
    SELECT row_ord, site_key, address, zip_code, {_ZIP5} AS zip5, shcode
    FROM coded JOIN current_file USING (file_name)
    WHERE NOT barred
"""

SNAPSHOT_INVENTORY = f"""{_DIRECTORY}
    SELECT file_name, file_name IN (SELECT file_name FROM snapshots) AS is_snapshot,
        file_name IN (SELECT file_name FROM current_file) AS is_current,
        count(address) AS site_rows, count(code) AS handling_rows,
        count(DISTINCT site_key) FILTER (code IS NULL) AS site_keys,
        count(address) FILTER (site_key IS NULL) AS missing_keys,
        count(*) FILTER (address = '') AS blank_addresses,
        count(site_key) FILTER (site_rows_of_key = 0) AS orphan_codes
    FROM (
        SELECT *, count(address) OVER (PARTITION BY file_name, site_key) AS site_rows_of_key
        FROM (FROM listed UNION ALL BY NAME FROM codes)
    )
    GROUP BY file_name
"""

SNAPSHOT_DIFF = f"""{_DIRECTORY}
    SELECT site_key,
        CASE WHEN earlier.address IS NULL THEN 'added' WHEN later.address IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        earlier.address AS old_address, later.address AS new_address,
        earlier.zip_code AS old_zip_code, later.zip_code AS new_zip_code,
        earlier.shcode AS old_shcode, later.shcode AS new_shcode
    FROM (FROM entries WHERE next_file = (SELECT file_name FROM current_file)) earlier
    FULL JOIN (FROM entries WHERE next_file IS NULL) later USING (site_key)
    WHERE (old_address = new_address AND old_zip_code = new_zip_code AND old_shcode = new_shcode)
        IS NOT TRUE
"""

SNAPSHOT_CONTINUITY = f"""
    WITH succession AS (
        SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS previous_file
        FROM (SELECT DISTINCT file_name FROM site_directory)
        WHERE regexp_full_match(file_name, '(?s)directory_.*[.]xlsx')
    ), last_codes AS (
        SELECT file_name, {_clean_key_sql("site_key")} AS key,
            regexp_matches(coalesce(handling_code, ''), 'SH07|SH09') AS bars
        FROM handling_codes
        QUALIFY row_ord = max(row_ord) OVER (PARTITION BY file_name, key)
    ), listed AS (
        SELECT file_name, key, max(row_ord) AS place, any_value(bars) AS bars
        FROM (SELECT *, {_clean_key_sql("site_key")} AS key FROM site_directory)
        LEFT JOIN last_codes USING (file_name, key)
        WHERE key IS NOT NULL
        GROUP BY file_name, key
    ), compared AS (
        SELECT file_name, was, now, barred, bars,
            max(was) FILTER (now IS NOT NULL) OVER (PARTITION BY file_name) AS last_kept
        FROM (
            SELECT succession.file_name, key, place AS was, bars AS barred
            FROM succession JOIN listed ON listed.file_name = previous_file
        ) FULL JOIN (SELECT file_name, key, place AS now, bars FROM listed) USING (file_name, key)
    )
    SELECT file_name, previous_file,
        count(was) FILTER (now IS NOT NULL) AS kept_keys,
        count(was) FILTER (now IS NULL) AS lost_keys,
        count(now) FILTER (was IS NULL) AS new_keys,
        count(was) FILTER (last_kept IS NULL OR was > last_kept) AS lost_tail,
        count(now) FILTER (barred AND bars IS NULL) AS dropped_bars,
        count(now) FILTER (barred AND NOT bars) AS lifted_bars
    FROM succession LEFT JOIN compared USING (file_name)
    GROUP BY file_name, previous_file
"""

DIRECTORY_UPSERT = f"""{_DIRECTORY}
    SELECT site_key, address, zip_code, shcode, min(file_name) OVER site AS first_file,
        file_name AS last_file, next_file IS NULL AS active
    FROM entries
    WINDOW site AS (PARTITION BY site_key)
    QUALIFY file_name = max(file_name) OVER site
"""

DIRECTORY_HISTORY = f"""{_DIRECTORY}
    SELECT site_key,
        (row_number() OVER (PARTITION BY site_key ORDER BY min(file_name)))::INTEGER AS version,
        address, zip_code, shcode, min(file_name) AS from_file,
        last(next_file ORDER BY file_name) AS until_file
    FROM (
        SELECT *, snapshot_no - row_number() OVER (
            PARTITION BY site_key, address, zip_code, shcode ORDER BY snapshot_no
        ) AS run
        FROM entries
    )
    GROUP BY site_key, address, zip_code, shcode, run
"""

HANDLING_CODE_CONFLICTS = f"""{_DIRECTORY}
    SELECT site_key, count(*) AS code_rows, count(DISTINCT code) AS distinct_codes,
        first(code ORDER BY row_ord) AS first_code, last(code ORDER BY row_ord) AS last_code,
        last(bars ORDER BY row_ord) AS excluded, count(DISTINCT bars) = 2 AS order_matters
    FROM codes JOIN current_file USING (file_name)
    WHERE site_key IS NOT NULL
    GROUP BY site_key
    HAVING distinct_codes > 1
"""

LINKED_SITE_OWNERS = f"""{_DIRECTORY}
    SELECT outreach_id, row_ord, owner_id, coalesce(linked_site_id, '') AS linked_site_id,
        coalesce(handling_code, '') AS sh_code, coalesce(rdo, '') AS rdo, coalesce(vpo, '') AS vpo,
        coalesce(rmo, '') AS rmo, coalesce(smp, '') AS smp
    FROM outreaches LEFT JOIN (
        SELECT *, TRY_CAST({_strip_sql("site_key")} AS BIGINT) AS owner_id
        FROM handling_codes JOIN current_file USING (file_name)
        WHERE {_strip_sql("site_key")} SIMILAR TO '[0-9]{{1,18}}'
    ) ON owner_id::VARCHAR = rtrim(outreaches.linked_site_id, ' ')
"""

# Matching


def _score_sql(a: str, b: str) -> str:
    """Build SQL for the similarity score based on the longest common subsequence.

    Fills the standard dynamic programming table one row per step. Indexes are wrapped in lists to
    match the accumulator type of list_reduce.
    """
    return f"""
        if({a} || {b} = '', 100, 200::DOUBLE * list_reduce(
            [[i] FOR i IN range(1, length({a}) + 1)],
            lambda above, i: list_reduce(
                [[j] FOR j IN range(1, length({b}) + 1)],
                lambda cells, j: list_append(cells, if({a}[i[1]] = {b}[j[1]],
                    above[j[1]] + 1, greatest(above[j[1] + 1], cells[j[1]]))),
                [0::BIGINT]),
            [0::BIGINT FOR j IN range(length({b}) + 1)]
        )[-1] / length({a} || {b}))"""


# Levenshtein distance is only a prefilter, to avoid scoring pairs that cannot reach the cutoff.
# It runs on ASCII-only copies of the addresses because DuckDB's implementation counts bytes.
SIMILAR_ADDRESS_PAIRS = f"""
    WITH keyed AS (
        SELECT address AS a, count(*) AS sites, regexp_replace(a, '[^ -~]', '?', 'g') AS plain
        FROM ({SITE_ADDRESS_CLEAN}) WHERE a <> '' GROUP BY a
    ), listed AS (
        SELECT address AS b, count(*) AS directory_rows,
            regexp_replace(b, '[^ -~]', '?', 'g') AS plain
        FROM ({DIRECTORY_PREPARE}) GROUP BY b
    ), hopeful AS MATERIALIZED (
        FROM keyed, listed
        WHERE 100 * abs(length(a) - length(b)) <= 15 * length(a || b)
            AND 100 * levenshtein(keyed.plain, listed.plain) <= 15 * length(a || b)
    ), scored AS MATERIALIZED (
        SELECT a AS address, b AS directory_address, {_score_sql("a", "b")} AS match_score, sites,
            directory_rows
        FROM hopeful
    )
    FROM scored WHERE match_score >= 85
"""

_CANDIDATES = f"""
    SELECT site_id, s.address, s.zip_code, s.zip5, row_ord, site_key, shcode, match_score,
        d.address AS matched_address, d.zip_code AS matched_zip, s.zip5 = d.zip5 AS zip_match,
        CASE WHEN match_score >= 95 THEN 'Match_95_and_Above'
            WHEN match_score >= 90 THEN 'Match_90_to_94' ELSE 'Match_85_to_89' END AS tier,
        (row_number() OVER (PARTITION BY site_id ORDER BY match_score DESC, row_ord))::INTEGER
            AS candidate_rank
    FROM ({SIMILAR_ADDRESS_PAIRS}) JOIN ({SITE_ADDRESS_CLEAN}) s USING (address)
    JOIN ({DIRECTORY_PREPARE}) d ON d.address = directory_address
"""

TOP_MATCH_CANDIDATES = f"""
    SELECT site_id, candidate_rank, row_ord, site_key, matched_address, match_score
    FROM ({_CANDIDATES}) WHERE candidate_rank <= 3
"""

_LONGEST_COMMON_SUBSTRING = """
    coalesce([piece FOR piece IN flatten([
        [substr(x, start, size) FOR start IN range(1, length(x) - size + 2)]
        FOR size IN range(length(x), 0, -1)
    ]) IF contains(y, piece)][1], '')"""

# `pieces` recursively splits each best-match pair around its longest common substring; `path` is
# the sort key for the resulting segments.
_BEST_MATCHES = f"""
    WITH RECURSIVE winners AS MATERIALIZED (
        FROM ({_CANDIDATES}) WHERE candidate_rank = 1
    ), pieces AS (
        SELECT *, {_LONGEST_COMMON_SUBSTRING} AS kept
        FROM (SELECT site_id, '' AS path, address AS x, matched_address AS y FROM winners)
        UNION ALL
        SELECT *, {_LONGEST_COMMON_SUBSTRING} FROM (
            SELECT site_id, path || unnest(['0', '2']),
                unnest([left(x, instr(x, kept) - 1), x[instr(x, kept) + length(kept):]]) AS x,
                unnest([left(y, instr(y, kept) - 1), y[instr(y, kept) + length(kept):]]) AS y
            FROM pieces WHERE kept <> ''
        )
    ), spelled AS (
        SELECT site_id, string_agg(gap, '') AS changed, string_agg(
                regexp_replace(gap, '(?s).', ' [\\0]', 'g')
                    || regexp_replace(kept, '(?s).', ' \\0', 'g'),
                '' ORDER BY path || '1'
            )[2:] AS differences
        FROM (
            SELECT *, if(kept <> '', '', if(length(y) < length(x), y || x, x || y)) AS gap
            FROM pieces
        )
        GROUP BY site_id
    ), explained AS (
        SELECT *, if(regexp_matches(changed, '\\p{{Nd}}'), 'Numerical',
            ['No Difference', '1 Letter Off', '2 Letters Off', '3 Letters Off', '>3 Letters Off']
                [least(length(changed), 4) + 1]) AS difference_type
        FROM winners JOIN spelled USING (site_id)
    )
"""

SITE_BEST_MATCH = f"""{_BEST_MATCHES}
    SELECT site_id, address, row_ord, site_key, matched_address, matched_zip,
        coalesce(match_score, 0) AS match_score, tier
    FROM ({SITE_ADDRESS_CLEAN}) LEFT JOIN winners USING (site_id, address)
"""

MATCH_DIFFERENCES = f"""{_BEST_MATCHES}
    SELECT site_id, address, matched_address, difference_type, differences FROM explained
"""

MATCH_ZIP_CHECKS = f"""{_BEST_MATCHES}
    SELECT site_id, zip_code, matched_zip, zip_score, zip_score > 85 AS zip_similar, zip_match
    FROM (SELECT *, {_score_sql("zip_code", "matched_zip")} AS zip_score FROM winners)
"""

EDIT_PATTERNS = f"""{_BEST_MATCHES}
    SELECT x AS site_piece, y AS directory_piece, count(*) AS occurrences,
        count(DISTINCT site_id) AS sites, min(site_id) AS example_site_id
    FROM pieces WHERE kept = '' AND x || y <> ''
    GROUP BY x, y
"""

RECONCILE_REPORT = f"""{_BEST_MATCHES}
    SELECT position, w.address, w.zip_code, shcode, matched_address, matched_zip, match_score,
        difference_type, differences, outreach_id::VARCHAR AS outreach_id, regional_assignment,
        zip_match, tier
    FROM ({WORKLIST_PREPARE}) w JOIN outreaches USING (outreach_id)
    JOIN explained ON site_id = primary_site_id
"""
