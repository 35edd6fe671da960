-- Wide readings grid: current versions of listed sensor codes with a value,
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
)
SELECT
    site_id,
    ts,
    arg_min(value, seq) FILTER (WHERE parameter_code = '00010') AS water_temp_c,
    arg_min(value, seq) FILTER (WHERE parameter_code = '00060') AS discharge_cfs,
    arg_min(value, seq) FILTER (WHERE parameter_code = '00095') AS conductance_uscm,
    arg_min(value, seq) FILTER (WHERE parameter_code = '00300') AS dissolved_oxygen_mgl,
    arg_min(value, seq) FILTER (WHERE parameter_code = '63680') AS turbidity_fnu
FROM usable
GROUP BY site_id, ts
