-- The ten busiest hours of the 11th to 13th among the CSV records of window 245.
WITH chosen AS (
    SELECT
        *,
        tpep_pickup_datetime::DATE AS pickup_date,
        date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds
    FROM $prepare_zone_window
    WHERE pickup_day BETWEEN 11 AND 13 AND seconds > 0 AND trip_distance > 0 AND total_amount > 0
)
SELECT
    row_number() OVER (
        ORDER BY count(vendorid) DESC, round(sum(total_amount) * 100) DESC, pickup_date, pickup_hour
    )::INT AS place,
    pickup_date, pickup_hour,
    if(pickup_hour = 5, 'Night', 'Morning') AS time_band,
    count(vendorid) AS trips,
    count(DISTINCT pulocationid) AS unique_pickup_zones,
    avg(passenger_count) AS avg_passenger_count,
    avg(seconds) / 60 AS avg_duration_minutes,
    avg(trip_distance) AS avg_trip_distance,
    avg(total_amount) AS avg_total_amount,
    sum(total_amount) AS total_revenue,
    100 * trips / sum(count(*)) OVER () AS trip_share_pct
FROM chosen
GROUP BY pickup_date, pickup_hour
QUALIFY place <= 10
