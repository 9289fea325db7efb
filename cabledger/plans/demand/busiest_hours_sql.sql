-- The ten hours with most valid trips, with or without a vendor.
SELECT
    pickup_date, pickup_hour,
    count(*) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    avg(passenger_count) AS avg_passenger_count,
    avg(duration_minutes) AS avg_duration_minutes,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount,
    sum(total_amount) AS total_revenue
FROM $valid_trips
GROUP BY ALL
ORDER BY trips DESC, round(total_revenue * 100) DESC, pickup_date, pickup_hour
LIMIT 10
