-- Paid 2024 trips and their prices per rate code and pair of service zones.
WITH services AS (SELECT locationid, min(service_zone) AS service_zone FROM zone_lookup GROUP BY locationid)
SELECT
    ratecodeid,
    coalesce(origin.service_zone, 'Unknown') AS pickup_service_zone,
    coalesce(destination.service_zone, 'Unknown') AS dropoff_service_zone,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY ratecodeid) AS code_share_pct,
    avg(fare_amount) AS avg_fare,
    sum(fare_amount) / sum(trip_distance * 1.60934::DOUBLE) AS fare_per_km
FROM zone_trips
LEFT JOIN services AS origin ON origin.locationid = pulocationid
LEFT JOIN services AS destination ON destination.locationid = dolocationid
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY ratecodeid, pickup_service_zone, dropoff_service_zone
