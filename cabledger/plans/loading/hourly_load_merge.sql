-- The hourly load, rebuilt in full from the merged trips.
SELECT
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    count(vendorid) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    sum(total_amount) AS total_revenue,
    bool_or(touched_hour IS NOT NULL) AS refreshed
FROM $late_trip_upsert
LEFT JOIN (SELECT DISTINCT date_trunc('hour', tpep_pickup_datetime) AS touched_hour FROM late_zone_trips)
    ON touched_hour = date_trunc('hour', tpep_pickup_datetime)
WHERE date_trunc('second', tpep_dropoff_datetime) > date_trunc('second', tpep_pickup_datetime)
    AND trip_distance > 0 AND total_amount > 0
GROUP BY ALL
