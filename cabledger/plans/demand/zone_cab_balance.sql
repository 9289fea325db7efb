-- Pickups, dropoffs and their difference per zone and band of the day.
WITH ends AS (
    SELECT pulocationid AS locationid, pickup_hour AS hour, true AS is_pickup FROM $routed_trips
    UNION ALL
    SELECT dolocationid, hour(tpep_dropoff_datetime), false FROM $routed_trips
)
SELECT
    locationid,
    zone_name,
    CASE
        WHEN hour < 6 THEN 'Night' WHEN hour < 12 THEN 'Morning' WHEN hour < 17 THEN 'Afternoon'
        WHEN hour < 22 THEN 'Evening' ELSE 'Late'
    END AS time_band,
    count(*) FILTER (is_pickup) AS pickups,
    count(*) FILTER (NOT is_pickup) AS dropoffs,
    dropoffs - pickups AS spare_cabs
FROM ends LEFT JOIN $zone_labels USING (locationid)
GROUP BY locationid, zone_name, time_band
