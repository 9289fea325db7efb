-- The load of every date and hour.
SELECT
    pickup_date, pickup_hour, time_band,
    count(vendorid) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    avg(passenger_count) AS avg_passenger_count,
    avg(duration_minutes) AS avg_duration_minutes,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount,
    sum(total_amount) AS total_revenue,
    100 * trips / sum(count(*)) OVER () AS trip_share_pct
FROM $valid_trips
GROUP BY pickup_date, pickup_hour, time_band
