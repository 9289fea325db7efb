-- Congestion and speed of every sliding hour once all trips have arrived.
SELECT
    time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime) - to_minutes(minutes_back) AS window_start,
    count(*) AS trips,
    sum(congested)::BIGINT AS congested_trips,
    avg(congested) AS congestion_share,
    sum(km) / sum(duration_hours) AS agg_speed_kmh
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM $measurable_trips)
GROUP BY ALL
