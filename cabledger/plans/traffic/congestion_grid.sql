-- Congestion, speed and detour per pickup cell and band of the day.
SELECT
    from_lat AS cell_lat, from_lon AS cell_lon, time_band, count(*) AS trips,
    sum(congested)::BIGINT AS congested_trips, avg(congested) AS congestion_share,
    sum(km) / sum(duration_hours) AS agg_speed_kmh, avg(km / haversine_km) AS avg_detour_ratio
FROM $measurable_trips
GROUP BY ALL
