-- Trailing 3, 12 and 24 hour means of water temperature over (ts - width, ts].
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
    SELECT site_id, ts, arg_min(value, seq) FILTER (WHERE parameter_code = '00010') AS water_temp_c
    FROM usable
    GROUP BY site_id, ts
)
SELECT
    g.site_id,
    g.ts,
    (SELECT avg(x.water_temp_c) FROM grid x WHERE x.site_id = g.site_id AND x.ts > g.ts - INTERVAL 3 HOUR AND x.ts <= g.ts) AS water_temp_roll_3hr,
    (SELECT avg(x.water_temp_c) FROM grid x WHERE x.site_id = g.site_id AND x.ts > g.ts - INTERVAL 12 HOUR AND x.ts <= g.ts) AS water_temp_roll_12hr,
    (SELECT avg(x.water_temp_c) FROM grid x WHERE x.site_id = g.site_id AND x.ts > g.ts - INTERVAL 24 HOUR AND x.ts <= g.ts) AS water_temp_roll_24hr
FROM grid g
