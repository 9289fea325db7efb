-- The pairs of cells with at least one in 500 of the measurable trips.
SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips_estimate
FROM $measurable_trips
GROUP BY from_lat, from_lon, to_lat, to_lon
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
