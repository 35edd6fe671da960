-- Per site and UTC day of observation: distinct landed rows, rows more than an
-- hour late, and the largest delay in whole seconds.
WITH landed AS (
    SELECT DISTINCT * FROM gauge_readings
)
SELECT
    site_id,
    CAST(timezone('UTC', ts) AS DATE) AS day,
    count(*) AS rows,
    count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_rows,
    max(CAST(trunc((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM landed
GROUP BY 1, 2
