-- The valid trips with their calendar columns.
SELECT
    vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, trip_distance, total_amount,
    duration_minutes, pickup_date, pickup_hour, weekday, is_weekend, time_band
FROM $valid_trips
