-- The five midday trips with most minutes per kilometre.
SELECT
    row_number() OVER (
        ORDER BY round(duration_minutes / km, 6) DESC, vendorid NULLS LAST, tpep_pickup_datetime, tpep_dropoff_datetime,
            trip_distance, pickup_latitude, pickup_longitude, haversine_km
    )::INT AS place,
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, duration_minutes,
    pickup_latitude, pickup_longitude, haversine_km, duration_minutes / km AS duration_per_km
FROM $measurable_trips
WHERE pickup_hour BETWEEN 11 AND 13
QUALIFY place <= 5
