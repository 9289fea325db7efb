-- The valid trips of 2015 and 2024 side by side, per month and band of the day.
SELECT
    month(pickup_date)::INT AS month_no,
    time_band,
    count(*) FILTER (data_year = 2015) AS trips_2015,
    count(*) FILTER (data_year = 2024) AS trips_2024,
    trips_2024 / nullif(trips_2015, 0) AS trips_ratio,
    avg(total_amount) FILTER (data_year = 2015) AS avg_total_2015,
    avg(total_amount) FILTER (data_year = 2024) AS avg_total_2024,
    sum(km) FILTER (data_year = 2015) / sum(duration_hours) FILTER (data_year = 2015) AS speed_kmh_2015,
    sum(km) FILTER (data_year = 2024) / sum(duration_hours) FILTER (data_year = 2024) AS speed_kmh_2024
FROM $derived_trips
WHERE seconds > 0 AND trip_distance > 0 AND total_amount > 0 AND year(pickup_date) = data_year
GROUP BY month_no, time_band
