﻿-- The projects that are due more than min_days days after run_date, and their chart volume.
WITH due_projects AS (
    SELECT project_id, project_type, datediff(due_date, :run_date) AS days_left
    FROM projects
    WHERE datediff(due_date, :run_date) > :min_days
),
volumes AS (
    SELECT
        c.project_id,
        count(*) AS charts,
        count(i.chart_id) AS imported_charts,
        count(DISTINCT c.site_id) AS sites
    FROM charts c
    LEFT SEMI JOIN due_projects p ON p.project_id = c.project_id
    LEFT JOIN (SELECT DISTINCT chart_id FROM chart_imports) i ON i.chart_id = c.chart_id
    GROUP BY c.project_id
)
SELECT
    p.project_id,
    t.label AS project_type,
    p.days_left,
    coalesce(v.charts, 0) AS charts,
    coalesce(v.imported_charts, 0) AS imported_charts,
    coalesce(v.sites, 0) AS sites
FROM due_projects p
LEFT JOIN code_list t ON t.list_type = 'ProjectType' AND t.code = p.project_type
LEFT JOIN volumes v ON v.project_id = p.project_id
