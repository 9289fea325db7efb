-- The exact median and 90th percentile of each route's minutes per band of the day.
SELECT
    pulocationid, dolocationid, time_band, count(*) AS trips,
    list_sort(list(duration_minutes))[(trips + 1) // 2] AS median_duration_minutes,
    list_sort(list(duration_minutes))[(9 * trips + 9) // 10] AS p90_duration_minutes
FROM $routed_trips
GROUP BY pulocationid, dolocationid, time_band
