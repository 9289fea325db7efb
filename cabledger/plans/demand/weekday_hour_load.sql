-- The usual and the peak load of each hour of the week in 2024.
SELECT
    weekday, pickup_hour, is_weekend,
    count(*) AS trips,
    trips / CASE WHEN weekday IN ('Mon', 'Tue') THEN 53 ELSE 52 END AS trips_per_day,
    first(pickup_date ORDER BY day_trips DESC, pickup_date) AS peak_date,
    max(day_trips) AS peak_trips,
    avg(total_amount) AS avg_total_amount
FROM (SELECT *, count(*) OVER (PARTITION BY pickup_date, pickup_hour) AS day_trips FROM $valid_trips)
WHERE year(pickup_date) = 2024
GROUP BY weekday, pickup_hour, is_weekend
