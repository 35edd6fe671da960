-- Per site: cells with usable readings, cells with two or more, cells whose values differ.
WITH ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY reading_id ORDER BY revised_at DESC, seq DESC) AS rn
    FROM gauge_readings r
),
usable AS (
    SELECT c.site_id, c.ts, c.parameter_code, c.value
    FROM ranked c
    JOIN gauge_sites s ON s.site_id = c.site_id
    WHERE c.rn = 1
      AND c.parameter_code IN ('00060', '00010', '00095', '00300', '63680')
      AND list_contains(s.parameter_codes, c.parameter_code)
      AND c.value IS NOT NULL AND NOT isnan(c.value)
),
cells AS (
    SELECT site_id, ts, parameter_code, count(*) AS n, count(DISTINCT value) AS distinct_values
    FROM usable
    GROUP BY site_id, ts, parameter_code
)
SELECT
    site_id,
    count(*) AS cells,
    count(*) FILTER (WHERE n >= 2) AS contested_cells,
    count(*) FILTER (WHERE distinct_values >= 2) AS disagreeing_cells
FROM cells
GROUP BY site_id
