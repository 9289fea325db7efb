-- The five midday trips with the highest speed.
SELECT
    row_number() OVER (
        ORDER BY round(speed_kmh, 6) DESC, vendorid NULLS LAST, tpep_pickup_datetime, tpep_dropoff_datetime,
            trip_distance, pickup_latitude, pickup_longitude, haversine_km
    )::INT AS place,
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_minutes,
    pickup_latitude, pickup_longitude, haversine_km, speed_kmh
FROM $measurable_trips
WHERE pickup_hour BETWEEN 11 AND 13
QUALIFY place <= 5
