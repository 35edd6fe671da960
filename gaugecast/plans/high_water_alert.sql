-- Entries whose rounded summary discharge is above the wadeable limit of the site's rubric.
WITH docs AS (
    SELECT doc_id, CAST(document AS JSON) AS j
    FROM published_forecasts
    WHERE json_valid(document)
),
entries AS (
    SELECT doc_id, j, unnest(json_keys(j -> 'stations')) AS station_key
    FROM docs
),
lookup AS (
    SELECT site_number, any_value(lower(trim(rubric))) AS rubric
    FROM gauge_sites
    GROUP BY site_number
    HAVING count(*) = 1
),
flat AS (
    SELECT
        e.doc_id,
        e.station_key,
        CAST(round_even(CAST(e.j -> 'stations' -> e.station_key -> 'current_summary' ->> 'discharge_cfs' AS DOUBLE), 0) AS BIGINT) AS discharge_cfs,
        CAST(CASE l.rubric WHEN 'tailwater' THEN 1800 WHEN 'mainstem' THEN 2000 END AS BIGINT) AS limit_cfs
    FROM entries e
    LEFT JOIN lookup l ON l.site_number = trim(e.j -> 'stations' -> e.station_key ->> 'station')
)
SELECT doc_id, station_key, discharge_cfs, limit_cfs, coalesce(discharge_cfs > limit_cfs, false) AS alert
FROM flat
