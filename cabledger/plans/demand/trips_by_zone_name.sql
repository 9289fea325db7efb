-- Paid trips per name of their pickup zone.
SELECT zone_name, count(*) AS trips
FROM zone_trips JOIN $zone_labels ON locationid = pulocationid
WHERE trip_distance > 0 AND fare_amount > 0
GROUP BY ALL
