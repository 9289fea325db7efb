-- The congested share and exact speed percentiles of each hour of the week.
SELECT
    weekday, pickup_hour, count(*) AS trips, avg(congested) AS congestion_share,
    list_sort(list(speed_kmh))[(trips + 9) // 10] AS p10_speed_kmh,
    list_sort(list(speed_kmh))[(trips + 1) // 2] AS median_speed_kmh,
    list_sort(list(speed_kmh))[(9 * trips + 9) // 10] AS p90_speed_kmh
FROM $measurable_trips
GROUP BY weekday, pickup_hour
