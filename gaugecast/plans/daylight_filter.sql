-- Published hours whose local hour on the site's clock is 5 through 21.
WITH docs AS (
    SELECT doc_id, CAST(document AS JSON) AS j
    FROM published_forecasts
    WHERE json_valid(document)
),
entries AS (
    SELECT doc_id, j, unnest(json_keys(j -> 'stations')) AS station_key
    FROM docs
),
hours AS (
    SELECT doc_id, station_key, j, unnest(range(CAST(coalesce(json_array_length(j -> 'stations' -> station_key -> 'hourly_timeline'), 0) AS BIGINT))) AS i
    FROM entries
),
lookup AS (
    SELECT site_number, any_value(time_zone) AS time_zone
    FROM gauge_sites
    GROUP BY site_number
    HAVING count(*) = 1
),
flat AS (
    SELECT
        h.doc_id,
        h.station_key,
        CAST(h.i + 1 AS INTEGER) AS position,
        CAST(json_extract(h.j -> 'stations' -> h.station_key -> 'hourly_timeline', '$[' || h.i || ']') ->> 'timestamp_utc' AS TIMESTAMPTZ) AS target_ts,
        coalesce(l.time_zone, 'America/New_York') AS zone
    FROM hours h
    LEFT JOIN lookup l ON l.site_number = trim(h.j -> 'stations' -> h.station_key ->> 'station')
)
SELECT doc_id, station_key, position, CAST(hour(timezone(zone, target_ts)) AS INTEGER) AS local_hour
FROM flat
WHERE hour(timezone(zone, target_ts)) BETWEEN 5 AND 21
