-- The valid trips per band of the day.
SELECT
    time_band, count(vendorid) AS trips, avg(duration_minutes) AS avg_duration,
    avg(trip_distance) AS avg_distance, sum(total_amount) AS total_revenue
FROM $valid_trips
GROUP BY ALL
