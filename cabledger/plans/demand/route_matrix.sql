-- Every route with its names, volume, duration, speed and revenue.
SELECT
    pulocationid, dolocationid, origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS origin_share_pct,
    avg(duration_minutes) AS avg_duration_minutes,
    sum(km) / sum(duration_hours) AS agg_speed_kmh,
    sum(total_amount) AS total_revenue
FROM $routed_trips
LEFT JOIN $zone_labels origin ON origin.locationid = pulocationid
LEFT JOIN $zone_labels destination ON destination.locationid = dolocationid
GROUP BY pulocationid, dolocationid, pickup_zone, dropoff_zone
