-- How many pickups and dropoffs have a zone id that the lookup CSV knows.
WITH ends AS (
    SELECT trip_end, id, id IN (SELECT locationid FROM $zone_lookup_load WHERE status = 'ok') AS known
    FROM (SELECT unnest(['pickup', 'dropoff']) AS trip_end, unnest([pulocationid, dolocationid]) AS id FROM zone_trips)
)
SELECT
    trip_end,
    count(ends.trip_end) AS total_rows,
    count(id) FILTER (known) AS matched_rows,
    total_rows - count(id) AS null_key_rows,
    count(id) FILTER (NOT known) AS unmatched_rows,
    count(DISTINCT id) FILTER (NOT known) AS unmatched_ids,
    100 * matched_rows / nullif(total_rows, 0) AS joinability_pct
FROM (VALUES ('pickup'), ('dropoff')) AS both_ends(trip_end) LEFT JOIN ends USING (trip_end)
GROUP BY trip_end
