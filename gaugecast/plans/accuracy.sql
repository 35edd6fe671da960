-- Persistence forecast on test rows (feature time from 2025-08-01 UTC): share of horizon rows whose later class equals the current one.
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
    SELECT
        site_id,
        ts,
        arg_min(value, seq) FILTER (WHERE parameter_code = '00010') AS t,
        arg_min(value, seq) FILTER (WHERE parameter_code = '00060') AS q,
        arg_min(value, seq) FILTER (WHERE parameter_code = '00300') AS o,
        arg_min(value, seq) FILTER (WHERE parameter_code = '63680') AS u
    FROM usable
    GROUP BY site_id, ts
),
rubrics AS (
    SELECT site_id, lower(trim(rubric)) AS rubric
    FROM gauge_sites
    WHERE lower(trim(rubric)) IN ('tailwater', 'mainstem')
),
rows AS (
    SELECT g.*, r.rubric, p.q AS q_hour_ago
    FROM grid g
    JOIN rubrics r ON r.site_id = g.site_id
    LEFT JOIN grid p ON p.site_id = g.site_id AND p.ts = g.ts - INTERVAL 1 HOUR
),
scored AS (
    SELECT
        site_id,
        ts,
        rubric,
        CASE
            WHEN t IS NULL THEN 1.5
            WHEN t >= 10 AND t <= 18 THEN 3.0
            WHEN (t >= 7 AND t < 10) OR (t > 18 AND t <= 21) THEN 2.0
            WHEN (t >= 4 AND t < 7) OR (t > 21 AND t <= 24) THEN 1.0
            ELSE 0.0
        END AS score_water_temp,
        CASE
            WHEN rubric = 'tailwater' THEN CASE
                WHEN q IS NULL THEN 1.5
                WHEN q >= 600 AND q <= 1800 THEN 3.0
                WHEN (q >= 300 AND q < 600) OR (q > 1800 AND q <= 2500) THEN 2.0
                WHEN (q >= 100 AND q < 300) OR (q > 2500 AND q <= 4000) THEN 1.0
                ELSE 0.0 END
            ELSE CASE
                WHEN q IS NULL THEN 1.0
                WHEN q >= 800 AND q <= 2000 THEN 2.0
                WHEN (q >= 400 AND q < 800) OR (q > 2000 AND q <= 3500) THEN 1.0
                ELSE 0.0 END
        END AS score_discharge,
        CASE WHEN rubric = 'tailwater' THEN
            CASE WHEN q IS NULL OR q_hour_ago IS NULL THEN 0.5 WHEN abs(q - q_hour_ago) < 200 THEN 1.0 ELSE 0.0 END
        END AS score_stability,
        CASE WHEN rubric = 'tailwater' THEN
            CASE WHEN o IS NULL THEN 1.0 WHEN o >= 8 THEN 2.0 WHEN o >= 6 THEN 1.0 ELSE 0.0 END
        END AS score_dissolved_oxygen,
        CASE WHEN rubric = 'mainstem' THEN
            CASE WHEN u IS NULL THEN 1.0 WHEN u <= 5 THEN 2.0 WHEN u <= 15 THEN 1.0 ELSE 0.0 END
        END AS score_turbidity
    FROM rows
),
summed AS (
    SELECT *,
        score_water_temp + score_discharge + coalesce(score_stability, 0) + coalesce(score_dissolved_oxygen, 0)
            + coalesce(score_turbidity, 0) AS composite_score
    FROM scored
),
labelled AS (
SELECT
    site_id,
    ts,
    score_water_temp,
    score_discharge,
    score_stability,
    score_dissolved_oxygen,
    score_turbidity,
    composite_score,
    CASE
        WHEN rubric = 'tailwater' AND composite_score BETWEEN 7 AND 9 THEN 'Good'
        WHEN rubric = 'tailwater' AND composite_score BETWEEN 4 AND 6 THEN 'Fair'
        WHEN rubric = 'mainstem' AND composite_score BETWEEN 5 AND 7 THEN 'Good'
        WHEN rubric = 'mainstem' AND composite_score BETWEEN 3 AND 4 THEN 'Fair'
        ELSE 'Poor'
    END AS condition
FROM summed

)
, numbered AS (
    SELECT site_id, ts,
        CASE condition WHEN 'Poor' THEN 0 WHEN 'Fair' THEN 1 WHEN 'Good' THEN 2 END AS label,
        row_number() OVER (PARTITION BY site_id ORDER BY ts) AS rn
    FROM labelled
),
pairs AS (
    SELECT a.site_id, a.label AS prediction, b.label AS label
    FROM (SELECT *, unnest(range(1, 49)) AS h FROM numbered) a
    JOIN numbered b ON b.site_id = a.site_id AND b.rn = a.rn + 4 * a.h
    WHERE a.ts >= TIMESTAMPTZ '2025-08-01 00:00:00+00'
)
SELECT site_id, count(*) AS test_rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pairs
GROUP BY site_id
