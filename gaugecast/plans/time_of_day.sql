-- Local hour on the site's clock and its part of the day for every grid row.
-- one row per site and time, the earliest-arriving value per sensor.
WITH ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY reading_id ORDER BY revised_at DESC, seq DESC) AS rn
    FROM gauge_readings r
),
usable AS (
    SELECT c.site_id, c.ts, c.parameter_code, c.value, c.seq
    FROM ranked c
    JOIN gauge_sites s ON s.site_id = c.site_id
    WHERE c.rn = 1
      AND c.parameter_code IN ('00060', '00010', '00095', '00300', '63680')
      AND list_contains(s.parameter_codes, c.parameter_code)
      AND c.value IS NOT NULL AND NOT isnan(c.value)
),
grid AS (SELECT DISTINCT site_id, ts FROM usable),
local AS (
    SELECT g.site_id, g.ts, CAST(hour(timezone(coalesce(s.time_zone, 'America/New_York'), g.ts)) AS INTEGER) AS local_hour
    FROM grid g
    JOIN gauge_sites s ON s.site_id = g.site_id
)
SELECT
    site_id,
    ts,
    local_hour,
    CASE
        WHEN local_hour <= 4 OR local_hour >= 22 THEN 'Night'
        WHEN local_hour <= 10 THEN 'Morning'
        WHEN local_hour <= 16 THEN 'Afternoon'
        ELSE 'Evening'
    END AS time_of_day
FROM local
