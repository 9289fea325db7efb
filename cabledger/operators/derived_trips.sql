-- Every trip of both layouts with its motion and calendar columns.
SELECT
    *,
    date_diff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime))
        AS seconds,
    seconds / 60 AS duration_minutes,
    seconds / 3600 AS duration_hours,
    trip_distance * 1.60934::DOUBLE AS km,
    km / nullif(duration_hours, 0) AS speed_kmh,
    tpep_pickup_datetime::DATE AS pickup_date,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    strftime(tpep_pickup_datetime, '%a') AS weekday,
    (weekday IN ('Sat', 'Sun'))::INT AS is_weekend,
    CASE
        WHEN pickup_hour BETWEEN 0 AND 5 THEN 'Night'
        WHEN pickup_hour BETWEEN 6 AND 11 THEN 'Morning'
        WHEN pickup_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN pickup_hour BETWEEN 17 AND 21 THEN 'Evening'
        ELSE 'Late'
    END AS time_band
FROM $unified_trips
