-- Each site's normalised rubric and zone with the wide column of every listed code.
WITH listed AS (
    SELECT DISTINCT s.site_id, s.site_number, s.rubric, s.time_zone, unnest(s.parameter_codes) AS parameter_code
    FROM gauge_sites s
)
SELECT
    l.site_id,
    l.parameter_code,
    l.site_number,
    CASE WHEN lower(trim(l.rubric)) IN ('tailwater', 'mainstem') THEN lower(trim(l.rubric)) END AS rubric,
    coalesce(l.time_zone, 'America/New_York') AS time_zone,
    p.column_name
FROM listed l
JOIN parameter_codes p ON p.parameter_code = l.parameter_code
