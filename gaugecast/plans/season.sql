-- Meteorological season of every grid row from its UTC month.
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
grid AS (SELECT DISTINCT site_id, ts FROM usable)
SELECT
    site_id,
    ts,
    CASE
        WHEN month(timezone('UTC', ts)) IN (12, 1, 2) THEN 'Winter'
        WHEN month(timezone('UTC', ts)) IN (3, 4, 5) THEN 'Spring'
        WHEN month(timezone('UTC', ts)) IN (6, 7, 8) THEN 'Summer'
        ELSE 'Fall'
    END AS season
FROM grid
