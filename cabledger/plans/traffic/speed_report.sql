-- Duration, speed, detour and congestion per midday hour, with exact percentiles.
SELECT
    pickup_hour,
    count(*) AS trips,
    avg(duration_minutes) AS avg_duration_minutes,
    list_sort(list(duration_minutes))[(trips + 1) // 2] AS median_duration_minutes,
    list_sort(list(duration_minutes))[(9 * trips + 9) // 10] AS p90_duration_minutes,
    avg(speed_kmh) AS avg_speed_kmh,
    sum(km) / sum(duration_hours) AS agg_speed_kmh,
    avg(haversine_km) AS avg_haversine_km,
    avg(km - haversine_km) AS avg_distance_gap_km,
    avg(km / haversine_km) AS avg_detour_ratio,
    avg(congested) AS congestion_candidate_share
FROM $measurable_trips
WHERE pickup_hour BETWEEN 11 AND 13
GROUP BY pickup_hour
