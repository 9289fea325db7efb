-- The ten busiest hours of window 245.
SELECT
    row_number() OVER (
        ORDER BY count(vendorid) DESC, round(sum(total_amount) * 100) DESC, pickup_date, pickup_hour
    )::INT AS place,
    pickup_date, pickup_hour, time_band,
    count(vendorid) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    avg(passenger_count) AS avg_passenger_count,
    avg(duration_minutes) AS avg_duration_minutes,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount,
    sum(total_amount) AS total_revenue,
    100 * trips / sum(count(*)) OVER () AS trip_share_pct
FROM $window_trips
GROUP BY pickup_date, pickup_hour, time_band
QUALIFY place <= 10
