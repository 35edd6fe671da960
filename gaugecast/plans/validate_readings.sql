-- Current versions that cannot feed the wide grid, with the first failing check.
WITH ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY reading_id ORDER BY revised_at DESC, seq DESC) AS rn
    FROM gauge_readings r
),
checked AS (
    SELECT
        c.reading_id, c.revised_at, c.site_id, c.parameter_code, c.ts,
        CASE
            WHEN s.site_id IS NULL THEN 'unknown_site'
            WHEN NOT coalesce(list_contains(s.parameter_codes, c.parameter_code), false) THEN 'unlisted_parameter'
            WHEN c.parameter_code NOT IN ('00060', '00010', '00095', '00300', '63680') THEN 'unused_parameter'
            WHEN c.value IS NULL OR isnan(c.value) THEN 'missing_value'
        END AS reason
    FROM ranked c
    LEFT JOIN gauge_sites s ON s.site_id = c.site_id
    WHERE c.rn = 1
)
SELECT * FROM checked WHERE reason IS NOT NULL
