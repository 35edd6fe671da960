-- Discharge of the same site's grid row exactly one and three hours earlier (a self-join).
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
grid AS (
    SELECT site_id, ts, arg_min(value, seq) FILTER (WHERE parameter_code = '00060') AS discharge_cfs
    FROM usable
    GROUP BY site_id, ts
)
SELECT g.site_id, g.ts, g.discharge_cfs, h1.discharge_cfs AS discharge_lag_1h, h3.discharge_cfs AS discharge_lag_3h
FROM grid g
LEFT JOIN grid h1 ON h1.site_id = g.site_id AND h1.ts = g.ts - INTERVAL 1 HOUR
LEFT JOIN grid h3 ON h3.site_id = g.site_id AND h3.ts = g.ts - INTERVAL 3 HOUR
